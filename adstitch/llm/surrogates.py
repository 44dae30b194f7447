"""Pseudonymize PII with surrogate values of the same kind, using only DataFrame operations.

Candidate surrogates for each distinct entity are generated from a hash of a secret key and its value. The
entity gets the first one that is neither a real value in the corpus nor assigned to another entity, so the
mapping is one-to-one and consistent across documents. Names preserve their script and gender, numbers
their format and valid check digits, and addresses their shape and top-level domain.

Mentions are deduplicated to entities before the shuffle and matched to surrogates with a salted join, so
an address in the footer of every page does not become a hot key. Intermediate tables in the shared
directory contain the real values until the process exits.
"""

import hashlib
import logging
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstitch.llm import entities
from adstitch.llm.entities import (
    CARD,
    EMAIL,
    FAMILY_NAME,
    GIVEN_NAME,
    IBAN,
    IP,
    PHONE,
    SSN,
)
from adstitch.llm.expressions import characters, let
from adstitch.llm.joins import join_results, broadcast_if_small, row_key, salted_join
from adstitch.llm.names import SCRIPTS
from adstitch.sources.outputs import materialize

# Spark redacts configs with "secret" in their name from its logs.
SECRET_KEY_CONF = "spark.adstitch.surrogates.secret"
_INSECURE_DEFAULT_KEY = "trial key, known to everybody"

# Candidates generated per entity in each round. Nearly all entities are assigned in the first round.
_CANDIDATES_PER_ROUND = (1, 8, 32)
_DIGITS = "0123456789"
_REPLACEMENT_BYTES = 160


def get_secret_key(spark: SparkSession) -> str:
    """Return the key from the session config, or warn and fall back to a public key meant for trial runs."""
    if key := spark.conf.get(SECRET_KEY_CONF, None):
        return key
    logging.getLogger(__name__).warning(
        "%s is not set, so anybody can test guesses at real values", SECRET_KEY_CONF
    )
    return _INSECURE_DEFAULT_KEY


def replace_personal_data(
    documents: DataFrame, secret_key: str, spans_column: str = "spans"
) -> DataFrame:
    """Replace PII in `text` with surrogates and add an array of their spans (`kind`, `start`, `end`).

    Spans are zero-based, end-exclusive code point offsets into the new text. Keep `secret_key` private:
    anyone who has it can test guesses at the real values. Null texts and texts without PII are unchanged.
    All rows are preserved, with or without a `doc_id`, and duplicates are rewritten identically. All
    columns are preserved, except that an existing `spans_column` is overwritten.
    """
    row_id = row_key("doc_id", "text")
    mentions = materialize(entities.find_mentions(documents, row_id.alias("row")))
    surrogates = assign_surrogates(mentions.select("kind", "value"), secret_key)
    entity = F.struct("kind", "value").alias("entity")
    replaced = salted_join(
        mentions.select("*", entity),
        surrogates.select(entity, "surrogate"),
        "entity",
        "row",
    )
    replacement_map = F.map_from_entries(
        F.collect_set(F.struct("number", F.struct("kind", "surrogate")))
    )
    plans = materialize(
        replaced.groupBy("row", "has_names").agg(replacement_map.alias("replacements"))
    )
    joined, plan_column = join_results(
        documents,
        row_id,
        broadcast_if_small(plans, F.size("replacements") * _REPLACEMENT_BYTES),
    )
    joined = joined.withColumn(
        plan_column,
        F.when(
            F.col(plan_column).isNotNull(),
            _build_replaced_segments(F.col("text"), F.col(plan_column)),
        ),
    )
    segments = F.col(plan_column)
    text = F.array_join(
        F.transform(
            segments, lambda segment: F.concat(segment["gap"], segment["mention"])
        ),
        "",
    )
    columns = {
        "text": F.coalesce(text, "text"),
        spans_column: F.coalesce(_compute_spans(segments), F.array()),
    }
    return joined.withColumns(columns).drop(plan_column)


def assign_surrogates(mentions: DataFrame, secret_key: str) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (`kind`, `value`).

    Surrogates never equal a real value in `mentions`, except for given names: these are sampled from
    common names and are only guaranteed to differ from the name they replace. An entity gets the same
    surrogate in two corpora unless it has a collision in either. If a format's value space is exhausted,
    the remaining entities get longer values.
    """
    if not secret_key:
        raise ValueError("surrogates need a key")
    kind, value = F.col("kind"), F.col("value")
    # Literals appear in query plans and logs, so use a hash instead of the raw key.
    key_hash = F.lit(hashlib.sha256(secret_key.encode()).hexdigest())
    attributes = {
        "script": entities.detect_script(value),
        "gender": entities.infer_gender(kind, value),
    }
    pending = materialize(mentions.distinct().withColumns(attributes))
    reserved = pending.filter(kind != GIVEN_NAME).select(
        "kind", value.alias("surrogate")
    )
    assigned = pending.select("kind", "value", value.alias("surrogate")).limit(0)
    for attempt in count():
        if pending.isEmpty():
            return assigned
        num_candidates = _CANDIDATES_PER_ROUND[
            min(attempt, len(_CANDIDATES_PER_ROUND) - 1)
        ]
        candidates = pending.withColumn(
            "draw", F.explode(F.sequence(F.lit(1), F.lit(num_candidates)))
        )
        candidates = candidates.withColumn(
            "seed",
            F.sha2(
                F.concat_ws("|", key_hash, F.lit(attempt), "draw", kind, value), 256
            ),
        )
        candidates = candidates.withColumn(
            "surrogate",
            _generate_surrogate(
                growth=max(0, attempt + 1 - len(_CANDIDATES_PER_ROUND))
            ),
        )
        available = candidates.select("kind", "value", "seed", "surrogate").join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        priority = F.when(value != F.col("surrogate"), F.struct("seed", "value"))
        unique_candidates = available.groupBy("kind", "surrogate").agg(
            F.min(priority).alias("first")
        )
        selected = unique_candidates.groupBy("kind", "first.value").agg(
            F.min_by("surrogate", "first.seed").alias("surrogate")
        )
        round_result = materialize(pending.join(selected, ["kind", "value"], "left"))
        newly_assigned = round_result.filter(F.col("surrogate").isNotNull()).select(
            "kind", "value", "surrogate"
        )
        assigned = assigned.union(newly_assigned)
        reserved = reserved.union(newly_assigned.drop("value"))
        pending = round_result.filter(F.col("surrogate").isNull()).drop("surrogate")


def _seeded_random_int(bound: Column | int, *salts: Column | str) -> Column:
    """Return an integer in [0, `bound`) from the row's `seed` and `salts`, which identify a position in the surrogate."""
    return F.pmod(F.xxhash64("seed", *map(F.lit, salts)), F.lit(bound)).cast("int")


def _random_char(alphabet: Column | str, *salts: Column | str) -> Column:
    return F.substring(
        F.lit(alphabet), _seeded_random_int(F.length(F.lit(alphabet)), *salts) + 1, 1
    )


def _random_word(words: Column, *salts: Column | str) -> Column:
    return F.get(words, _seeded_random_int(F.size(words), *salts))


def _lookup_by_script(script: Column, field: str) -> Column:
    return F.coalesce(
        *(
            F.when(script == name, getattr(spec, field))
            for name, spec in SCRIPTS.items()
        )
    )


def _lookup_by_script_and_gender(field: str) -> Column:
    word_lists = [
        (name, *entry)
        for name, script in SCRIPTS.items()
        for entry in getattr(script, field).items()
    ]
    cases = [
        F.when((F.col("script") == name) & (F.col("gender") == gender), words)
        for name, gender, words in word_lists
    ]
    return F.split(F.coalesce(*cases), " ")


def _concat_parts(num_parts: Column | int, make_part, separator: str = "") -> Column:
    """Join `make_part(0)` through `make_part(num_parts - 1)` with `separator`."""
    return F.array_join(
        F.transform(
            F.array_repeat(F.lit(0), F.lit(num_parts)),
            lambda _, index: make_part(index),
        ),
        separator,
    )


def _random_digits(length: Column | int) -> Column:
    return _concat_parts(length, lambda index: _random_char(_DIGITS, "digit", index))


def _generate_surrogate(growth: int) -> Column:
    """Generate a surrogate for the row's entity, extended by `growth` steps beyond its normal length."""
    kind = F.col("kind")
    value = F.col("value")
    script = F.col("script")
    length = F.length(value) + growth
    first_char = F.left(value, F.lit(1))

    def random_syllable(index: Column) -> Column:
        return F.concat(
            *(
                _random_char(_lookup_by_script(script, field), field, index)
                for field in ("consonants", "vowels")
            )
        )

    def random_given_name(index: Column) -> Column:
        return F.lower(_random_word(_lookup_by_script_and_gender("given"), index))

    area_digit = F.when(first_char == "0", first_char).otherwise(
        _random_char("23456789", "area")
    )
    return (
        F.when(kind == EMAIL, F.concat(_random_digits(growth), _generate_email(value)))
        .when(kind == IBAN, _generate_iban(value, growth))
        .when(
            kind == CARD,
            let(F.concat(first_char, _random_digits(length - 2)), _append_luhn_digit),
        )
        .when(
            kind == SSN,
            F.concat(_random_char("1234578", "area"), _random_digits(length - 1)),
        )
        .when(
            kind == IP,
            F.concat(
                _generate_ip(value, any_width=growth > 0),
                _random_digits(max(0, growth - len(_CANDIDATES_PER_ROUND))),
            ),
        )
        .when(kind == PHONE, F.concat(area_digit, _random_digits(length - 1)))
        .when(kind == GIVEN_NAME, _concat_parts(1 + growth, random_given_name, "-"))
        .otherwise(
            F.concat(
                _concat_parts(2 + growth, random_syllable),
                _random_word(_lookup_by_script_and_gender("endings"), "ending"),
            )
        )
    )


def _generate_email(value: Column) -> Column:
    """Replace each digit, vowel and consonant with a random one of its class, preserving the top-level domain."""

    def replace_char(character: Column, index: Column) -> Column:
        def get_letter_alphabet(script: Column) -> Column:
            vowels = _lookup_by_script(script, "vowels")
            return F.when(F.contains(vowels, character), vowels).otherwise(
                _lookup_by_script(script, "consonants")
            )

        alphabet = F.when(
            character.rlike(r"\p{L}"),
            let(entities.detect_script(character), get_letter_alphabet),
        )
        alphabet = alphabet.when(character.rlike(r"\d"), _DIGITS).otherwise(character)
        return let(alphabet, lambda chars: _random_char(chars, "email", index))

    prefix = F.regexp_replace(value, r"[^.]+$", "")
    return F.concat(
        F.array_join(F.transform(characters(prefix), replace_char), ""),
        F.substring_index(value, ".", -1),
    )


def _append_luhn_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, _DIGITS, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(characters(F.reverse(digits)), weight_digit),
        F.lit(0),
        lambda acc, term: acc + term,
    )
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _generate_iban(value: Column, growth: int) -> Column:
    """Generate an IBAN with the same country code and bank letters, random digits and valid check digits."""
    country = F.left(value, F.lit(2))

    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    def build_iban(account: Column) -> Column:
        remainder = F.aggregate(
            characters(F.concat(account, country, F.lit("00"))), F.lit(0), update_mod97
        )
        return F.concat(
            country, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    bank = F.regexp_extract(value, r"^.{4}([A-Z]*)", 1)
    return let(
        F.concat(bank, _random_digits(F.length(value) - F.length(bank) - 4 + growth)),
        build_iban,
    )


def _generate_ip(value: Column, any_width: bool) -> Column:
    def random_octet(original: Column, index: Column) -> Column:
        width = F.lit(0) if any_width else F.length(original)
        low = F.get(F.lit([1, 1, 10, 100]), width)
        high = F.get(F.lit([255, 10, 100, 255]), width)
        return (low + _seeded_random_int(high - low, "octet", index)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), random_octet), ".")


def _build_replaced_segments(text: Column, plan: Column) -> Column:
    """Split the text into ordered (`gap`, `mention`, `kind`) segments and apply the replacements in `plan`.

    `kind` is null for segments without a replacement.
    """

    def build_segment(part: Column, index: Column) -> Column:
        def apply_replacement(replacement: Column) -> Column:
            mention = F.coalesce(
                _format_surrogate(
                    replacement["kind"], replacement["surrogate"], part["surface"]
                ),
                part["surface"],
                F.lit(""),
            )
            return F.struct(
                part["gap"].alias("gap"),
                mention.alias("mention"),
                replacement["kind"].alias("kind"),
            )

        return let(F.try_element_at(plan["replacements"], index), apply_replacement)

    pattern = entities.segment_pattern(plan["has_names"])
    gaps = F.split(text, pattern)
    surfaces = F.regexp_extract_all(text, pattern, 0)
    parts = F.zip_with(
        gaps,
        surfaces,
        lambda gap, surface: F.struct(gap.alias("gap"), surface.alias("surface")),
    )
    return F.transform(parts, build_segment)


def _format_surrogate(kind: Column, surrogate: Column, surface: Column) -> Column:
    """Format a surrogate to match the case and separators of the mention's surface form."""
    capitalised = F.array_join(
        F.transform(F.split(surrogate, "-"), lambda part: F.initcap(part)), "-"
    )
    return (
        F.when(kind.isin(IBAN, CARD, SSN, PHONE), _fill_slots(kind, surrogate, surface))
        .when(surface == F.upper(surface), F.upper(surrogate))
        .when(kind.isin(GIVEN_NAME, FAMILY_NAME), capitalised)
        .otherwise(surrogate)
    )


def _fill_slots(kind: Column, surrogate: Column, surface: Column) -> Column:
    """Fill the alphanumeric slots of `surface` with the surrogate, right-aligned. Overflow goes in the first slot."""

    def count_slots(text: Column) -> Column:
        return F.regexp_count(text, F.lit(r"[A-Z\d]"))

    num_replaced = F.least(
        count_slots(surface), F.when(kind == PHONE, entities.NATIONAL_DIGITS)
    )

    def replace_char(character: Column, index: Column) -> Column:
        def fill_slot(position_from_end: Column) -> Column:
            keep_original = (count_slots(character) == 0) | (
                position_from_end > num_replaced
            )
            prefix = F.left(surrogate, F.length(surrogate) - position_from_end + 1)
            return (
                F.when(keep_original, character)
                .when(position_from_end == num_replaced, prefix)
                .otherwise(F.right(prefix, F.lit(1)))
            )

        return let(count_slots(F.substr(surface, index + 1)), fill_slot)

    return F.array_join(F.transform(characters(surface), replace_char), "")


def _compute_spans(segments: Column) -> Column:
    def accumulate_span(acc: Column, segment: Column) -> Column:
        start = acc["end"] + F.length(segment["gap"])
        end = start + F.length(segment["mention"])
        span = F.struct(
            segment["kind"].alias("kind"), start.alias("start"), end.alias("end")
        )
        spans = F.when(segment["kind"].isNull(), acc["spans"]).otherwise(
            F.array_append(acc["spans"], span)
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    return F.aggregate(
        segments,
        F.struct(F.lit(0).alias("end"), empty_spans.alias("spans")),
        accumulate_span,
        lambda acc: acc["spans"],
    )
