"""Score text for toxicity after deobfuscation.

A lexicon is learned from labelled documents: the words and stems that are significantly overrepresented
in the toxic ones. Logistic regression maps the weighted count and density of these words to a probability.
Text is deobfuscated first, so obfuscated spellings are detected even if only the plain one was labelled.
Spelling correction (`mend`) can mistake a rare word for a misspelt common one (`butt`, `but`). The model
is therefore trained on deciphered but uncorrected text, and each text gets the higher of its scores
before and after correction.

Scoring is a single pass over the full texts, with no shuffle.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstitch.llm.batches import apply_text_udf, split_words
from adstitch.llm.deobfuscation import CharacterModel, train_character_model
from adstitch.llm.expressions import matches
from adstitch.llm.superminhash import build_shingle_sets, compute_signatures
from adstitch.llm.training import sample_labelled_documents
from adstitch.sources.outputs import materialize

# A word's terms are the word itself and its prefixes of these lengths.
_STEM_LENGTHS = (5, 7)
_STEM_MARKER = "-"
# Log odds ratio thresholds: terms get full weight at or above the first and are dropped below the second.
_DECISIVE_LOG_RATIO, _LEAST_LOG_RATIO = 5.0, 2.5
_DENSITY_FLOOR = 0.002
_NEWTON_STEPS = 30
_L2_PENALTY = 0.1
# Initial coefficients and regularization target: a text is assumed clean in the absence of evidence.
_PRIOR_COEFFICIENTS = (-3.0, 0.0, 0.0)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity classifier.

    Training uses at most `max_examples` full labelled documents. The lexicon keeps the `max_terms` most
    significant terms with a G statistic of at least `min_significance`.
    """

    max_examples: int = 40_000
    max_terms: int = 100_000
    min_significance: float = 20.0


class Lexicon(NamedTuple):
    """Toxic terms and their weights, from 0 to 1."""

    terms: pa.Array
    weights: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return the intercept and the log weighted count and log density of lexicon words per deobfuscated text."""
        tokens = split_words(texts)
        words = split_words(
            pc.replace_substring_regex(pc.utf8_lower(tokens.vocabulary), r"\P{L}+", " ")
        )
        stems = [
            pc.utf8_replace_slice(words.vocabulary, length, 2**31 - 1, _STEM_MARKER)
            for length in _STEM_LENGTHS
        ]
        term_indices = [
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            for terms in (words.vocabulary, *stems)
        ]
        weights = np.append(self.weights, 0)[term_indices].max(axis=0)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            token_sums = np.bincount(
                words.text_numbers(), word_values[words.ids], len(tokens.vocabulary)
            )
            return np.bincount(
                tokens.text_numbers(), token_sums[tokens.ids], len(texts)
            )

        weighted_count = sum_per_text(weights)
        density = weighted_count / np.maximum(sum_per_text(np.ones(len(weights))), 1)
        return np.column_stack(
            [
                np.ones(len(texts)),
                np.log1p(weighted_count),
                np.log1p(density / _DENSITY_FLOOR),
            ]
        )


class ToxicityModel(NamedTuple):
    characters: CharacterModel
    lexicon: Lexicon
    coefficients: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        deciphered = self.characters.decipher(texts)
        corrected = self.characters.mend(deciphered)
        scores = self._scores(deciphered)
        changed = np.flatnonzero(
            pc.not_equal(corrected, deciphered).to_numpy(zero_copy_only=False)
        )
        if len(changed):
            scores[changed] = np.maximum(
                scores[changed], self._scores(corrected.take(changed))
            )
        return scores

    def _scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid((self.lexicon.features(texts) * self.coefficients).sum(axis=1))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on `documents` (`doc_id`, `text`) and `labels` (`doc_id`, `label`: 1 toxic, 0 clean).

    The character model is trained on all documents, without labels. Nulls and duplicates are handled as
    described in `sample_labelled_documents`. With no training examples, every text scores 0.05.
    """
    character_model = train_character_model(documents)
    sample = _deduplicate_examples(
        sample_labelled_documents(documents, labels, settings.max_examples)
    )
    deciphered = apply_text_udf(
        lambda texts: character_model.decipher(texts), "string", F.col("text")
    )
    examples = materialize(sample.select("label", deciphered.alias("restored")))
    lexicon = _learn_lexicon(examples, settings)
    features = apply_text_udf(
        lambda texts: pa.array(lexicon.features(texts).tolist()),
        "array<double>",
        F.col("restored"),
    )
    rows = sorted(examples.select(features, "label").collect())
    return ToxicityModel(
        character_model,
        lexicon,
        _fit_logistic([row[0] for row in rows], [row[1] for row in rows]),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, score_column: str = "score"
) -> DataFrame:
    """Add each row's toxicity probability, computed only from its full `text`.

    Null text is treated as empty, which gets the lowest score. All rows are preserved, including
    duplicates. All columns are preserved, except that an existing `score_column` is overwritten.
    """
    score = apply_text_udf(
        lambda texts: pa.array(model.probabilities(texts)), "double", F.col("text")
    )
    return documents.withColumn(score_column, score)


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash, so rare words in heavily duplicated texts do not look significant."""

    def compute_minhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            compute_signatures(build_shingle_sets(texts, shingle_words=3), slots=1)[
                :, 0
            ].view(np.int64)
        )

    keyed = sample.withColumn(
        "shingle", apply_text_udf(compute_minhash, "long", F.col("text"))
    )
    return keyed.groupBy("label", "shingle").agg(
        F.min_by("text", "doc_id").alias("text")
    )


def _learn_lexicon(examples: DataFrame, settings: ToxicitySettings) -> Lexicon:
    def extract_terms(word: Column) -> Column:
        return F.array(
            word,
            *(
                F.concat(F.left(word, F.lit(length)), F.lit(_STEM_MARKER))
                for length in _STEM_LENGTHS
            ),
        )

    words = F.array_distinct(matches(F.lower("restored"), r"\p{L}+"))
    terms = examples.select(
        "label",
        F.explode(F.array_distinct(F.flatten(F.transform(words, extract_terms)))).alias(
            "term"
        ),
    )
    is_toxic = F.col("label") == 1
    toxic = F.col("toxic")
    clean = F.col("clean")
    counts = terms.groupBy("term").agg(
        F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean")
    )
    counts = materialize(counts)
    total_toxic, total_clean = (
        (total or 0) + 1 for total in counts.agg(F.sum(toxic), F.sum(clean)).first()
    )

    def compute_g_term(count: Column, total: int) -> Column:
        expected = (toxic + clean) * total / (total_toxic + total_clean)
        return F.when(count > 0, 2 * count * F.log(count / expected)).otherwise(0.0)

    g_statistic = compute_g_term(toxic, total_toxic) + compute_g_term(
        clean, total_clean
    )
    log_ratio = F.log((toxic + 0.5) / total_toxic) - F.log((clean + 0.5) / total_clean)
    significant_terms = counts.filter(
        (g_statistic >= settings.min_significance) & (log_ratio >= _LEAST_LOG_RATIO)
    )
    weight = F.least(
        (log_ratio - _LEAST_LOG_RATIO) / (_DECISIVE_LOG_RATIO - _LEAST_LOG_RATIO),
        F.lit(1.0),
    )
    top_terms = (
        significant_terms.orderBy(g_statistic.desc(), "term")
        .limit(settings.max_terms)
        .select("term", weight)
        .toArrow()
    )
    return Lexicon(top_terms[0].combine_chunks(), top_terms[1].to_numpy())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic(features: list[list[float]], labels: list[int]) -> np.ndarray:
    """Fit L2-regularized logistic regression with Newton's method, clipping each step to unit norm."""
    coefficients = prior = np.array(_PRIOR_COEFFICIENTS)
    features = np.reshape(features, (-1, len(prior)))
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (predicted - labels) + _L2_PENALTY * (
            coefficients - prior
        )
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + _L2_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1.0, np.linalg.norm(step))
    return coefficients
