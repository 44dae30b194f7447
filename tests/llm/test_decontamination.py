"""Test set-join decontamination against a brute-force sliding-window reference."""

import random
import re

import pytest

from adstitch.llm.decontamination import (
    OverlapSettings,
    flag_contaminated,
    drop_contaminated,
)
from adstitch.llm.joins import BROADCAST_BYTES_CONF
from adstitch.session import configured
from tests.llm.support import (
    documents,
    generate_words,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def brute_force(rows, items, settings: OverlapSettings) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def meets_containment(span: list, window: list) -> bool:
        width = min(len(window), settings.shingle_words)
        matches = [
            span[i : i + width] == window[i : i + width]
            for i in range(len(window) - width + 1)
        ]
        return 100 * sum(matches) >= settings.containment_percent * len(matches)

    expected = []
    for doc_id, text in rows:
        words, hit_positions, hit_item_ids = tokenize(text), set(), set()
        for item_id, item in ((item_id, tokenize(text)) for item_id, text in items):
            size = min(len(item), settings.window_words or len(item))
            for window in [
                item[offset : offset + size]
                for offset in range(len(item) - size + 1)
                if item
            ]:
                for start in (
                    s
                    for s in range(len(words) - size + 1)
                    if meets_containment(words[s : s + size], window)
                ):
                    hit_positions.update(range(start, start + size))
                    hit_item_ids.add(item_id)
        expected.append(
            (
                doc_id,
                text,
                len(words),
                len(hit_positions),
                sorted(hit_item_ids),
                bool(hit_positions),
            )
        )
    return expected


@pytest.mark.parametrize(
    "settings, broadcast_bytes",
    [
        (OverlapSettings(), 10**7),
        (OverlapSettings(None, 2, 60), 0),
        (OverlapSettings(6, 1, 80), 10**7),
    ],
)
def test_hits_match_sliding_window_reference(spark, settings, broadcast_bytes):
    rng = random.Random(1)
    sources = [generate_words(rng, size) for size in (1, 2, 3, 9, 10, 11, 25, 25)] + [
        ["la"] * 12,
        ["É", "é_K"],
    ]
    items = [
        *enumerate(map(" ".join, sources)),
        (50, " ".join(sources[6][5:20])),
        (51, None),
        (52, "?!"),
    ]

    def generate_text() -> str:
        source = rng.choice(sources)
        excerpt = source[rng.choice([0, 0, 1, 4]) :][: rng.choice([9, 10, 99])]
        excerpt = [
            rng.choice([word] * 20 + [word.upper(), "other"]) for word in excerpt
        ]
        return rng.choice([" ", ", ", "_\n"]).join(
            generate_words(rng, rng.choice([0, 6])) + excerpt * rng.choice([1, 1, 2])
        )

    rows = [
        *enumerate(generate_text() for _ in range(150)),
        (200, None),
        (201, ""),
        (202, "é é k"),
        (203, "É é K"),
    ]
    expected = brute_force(rows, items, settings)
    assert 30 < sum(row[-1] for row in expected) < 130
    with configured(spark, {BROADCAST_BYTES_CONF: str(broadcast_bytes)}):
        flagged_df = flag_contaminated(
            documents(spark, rows), benchmark(spark, items * 2), settings
        )
        assert_same_rows(flagged_df, expected)
    assert not uses_python_udf(flagged_df)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    item = "one two three"
    long_text = " ".join(generate_words(random.Random(2), 200_000))
    clean_rows = [(None, "one two"), (1, None), (2, long_text), (3, ""), (3, "")]
    names = ["row", "result", "words", "count", "n_hit"]
    df = with_conflicting_columns(
        documents(
            spark,
            [
                *clean_rows,
                (None, item),
                (2, f"{long_text} {item}"),
                (4, item),
                (4, item),
            ],
        ),
        *names,
    )
    assert_same_rows(
        drop_contaminated(df, benchmark(spark, [(None, item)])),
        [(*row, *names) for row in clean_rows],
    )


def test_handles_empty_benchmark_or_documents(spark):
    assert_same_rows(
        flag_contaminated(documents(spark, [(1, "a")]), benchmark(spark, [])),
        [(1, "a", 1, 0, [], False)],
    )
    assert (
        flag_contaminated(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
