"""Test which properties of the original values surrogates preserve. All personal data here is synthetic."""

import re

import pytest

from adstitch.llm.joins import BROADCAST_BYTES_CONF
from adstitch.llm.names import FEMALE, MALE, SCRIPTS
from adstitch.llm.surrogates import assign_surrogates, replace_personal_data
from adstitch.session import configured
from tests.llm.support import documents, uses_python_udf, with_conflicting_columns
from tests.support import collect_tuples

KEY = "made-up key"
FORMATS = {
    "jo.doe+7@mail.example.org": (
        "email",
        r"[^aeiou][aeiou]\.[a-z]{3}\+\d@[a-z]{4}\.[a-z]{7}\.org",
    ),
    "JO.DOE+7@MAIL.EXAMPLE.ORG": ("email", r"[A-Z]{2}\.[A-Z]{3}\+\d@[A-Z.]{12}\.ORG"),
    "иван@пример.рф": ("email", r"[а-я]{4}@[а-я]{6}\.рф"),
    "+1 (202) 555-0143": ("phone", r"\+1 \([2-9]\d\d\) \d{3}-\d{4}"),
    "202.555.0143": ("phone", r"[2-9]\d\d\.\d{3}\.\d{4}"),
    "+44 20 7946 0958": ("phone", r"\+44 \d\d \d{4} \d{4}"),
    "01 99 00 12 34": ("phone", r"0\d( \d\d){4}"),
    "4111 1111 1111 1111": ("card", r"4\d{3}( \d{4}){3}"),
    "4111111111111111": ("card", r"4\d{15}"),
    "0123456789012345": ("card", r"0\d{15}"),
    "3782 822463 10005": ("card", r"3\d{3} \d{6} \d{5}"),
    "078-05-1120": ("ssn", r"\d{3}-\d\d-\d{4}"),
    "192.0.2.17": ("ip", r"(1\d\d|2[0-4]\d|25[0-4])\.\d\.\d\.[1-9]\d"),
    "GB82 WEST 1234 5698 7654 32": ("iban", r"GB\d\d WEST( \d{4}){3} \d\d"),
    "DE89370400440532013000": ("iban", r"DE\d{20}"),
}
PEOPLE = [
    "Anna Quill met Dr. Peter Marsh. Later Ms. Quill wrote to MARSH, and Anna left. Others stayed.",
    "They asked Mrs Quill.",
    "Ольга Петрова и Иван Петров",
    "Νίκος Παπαδόπουλος",
]
CLEAN = [
    None,
    "",
    "Version 2.0 of The Apache License, 2024-01-15, costs 1,234.50 at 12:30. Quill and Anna. 1.2.3.4.5",
]
TEXTS = [*(f"é😀 {value}, end" for value in FORMATS), *PEOPLE, *CLEAN]


@pytest.fixture(scope="module")
def replaced(spark) -> dict:
    rows = replace_personal_data(documents(spark, enumerate(TEXTS)), KEY).collect()
    return {TEXTS[row.doc_id]: row for row in rows}


def surrogate(replaced, value: str) -> str:
    return replaced[f"é😀 {value}, end"].text.removeprefix("é😀 ").removesuffix(", end")


def extract_span_texts(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.spans]


@pytest.mark.parametrize("value", FORMATS)
def test_surrogate_changes_value_and_preserves_format(replaced, value):
    kind, pattern = FORMATS[value]
    assert (
        re.fullmatch(pattern, surrogate(replaced, value))
        and surrogate(replaced, value) != value
    )
    assert list(map(tuple, replaced[f"é😀 {value}, end"].spans)) == [
        (kind, 3, 3 + len(value))
    ]


def test_entity_gets_same_surrogate_across_formats(replaced):
    def get_normalized_surrogate(value: str) -> str:
        return re.sub(r"\W", "", surrogate(replaced, value)).lower()

    assert get_normalized_surrogate(
        "jo.doe+7@mail.example.org"
    ) == get_normalized_surrogate("JO.DOE+7@MAIL.EXAMPLE.ORG")
    assert get_normalized_surrogate(
        "+1 (202) 555-0143"
    ) == "1" + get_normalized_surrogate("202.555.0143")
    assert get_normalized_surrogate("4111 1111 1111 1111") == get_normalized_surrogate(
        "4111111111111111"
    )


def test_check_digits_are_valid(replaced):
    card = surrogate(replaced, "4111111111111111")
    iban = surrogate(replaced, "GB82 WEST 1234 5698 7654 32").replace(" ", "")
    assert (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(card))
        )
        % 10
        == 0
    )
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_name_surrogates_preserve_gender_and_coreference(replaced):
    anna, quill, peter, marsh = extract_span_texts(replaced[PEOPLE[0]])[:4]
    expected = f"{anna} {quill} met Dr. {peter} {marsh}. Later Ms. {quill} wrote to {marsh.upper()}, and {anna} left."
    assert replaced[PEOPLE[0]].text == f"{expected} Others stayed."
    assert replaced[PEOPLE[1]].text == f"They asked Mrs {quill}."
    assert (
        anna in SCRIPTS["Latin"].given[FEMALE].split()
        and peter in SCRIPTS["Latin"].given[MALE].split()
    )
    assert len({anna, quill, peter, marsh, "Anna", "Quill", "Peter", "Marsh"}) == 8


def test_name_surrogates_preserve_script(replaced):
    olga, petrova, ivan, petrov = extract_span_texts(replaced[PEOPLE[2]])
    assert (
        olga in SCRIPTS["Cyrillic"].given[FEMALE].split()
        and ivan in SCRIPTS["Cyrillic"].given[MALE].split()
    )
    assert re.fullmatch("[А-Я][а-я]+(а|ая)", petrova) and re.fullmatch(
        "[А-Я][а-я]+(ов|ин|ий)", petrov
    )
    assert re.fullmatch(r"[Ά-ώ]+ς [Α-Ω][ά-ώ]+ς", replaced[PEOPLE[3]].text)


@pytest.mark.parametrize("text", CLEAN)
def test_text_without_personal_data_is_unchanged(replaced, text):
    assert (replaced[text].text, replaced[text].spans) == (text, [])


def test_surrogates_avoid_collisions_when_value_space_is_saturated(spark):
    given_names = [
        ("given_name", name.lower()) for name in SCRIPTS["Latin"].given[FEMALE].split()
    ]
    addresses = [
        ("ip", f"{a}.{b}.{c}.{d}")
        for a in range(1, 10)
        for b in range(10)
        for c in range(10)
        for d in range(9)
    ]
    entities_df = spark.createDataFrame(
        given_names + addresses + given_names, "kind string, value string"
    )
    assignments = collect_tuples(assign_surrogates(entities_df, KEY))
    assert sorted(row[:2] for row in assignments) == sorted(given_names + addresses)
    assert len({replacement for _, _, replacement in assignments}) == len(assignments)
    assert all(value != replacement for _, value, replacement in assignments)
    assert not {("ip", replacement) for _, _, replacement in assignments} & set(
        addresses
    )


def test_surrogates_are_deterministic_per_key(spark, replaced):
    text = TEXTS[0]
    assert (
        replace_personal_data(documents(spark, [(9, text)]), KEY).first().text
        == replaced[text].text
    )
    assert (
        replace_personal_data(documents(spark, [(9, text)]), "another").first().text
        != replaced[text].text
    )


def test_handles_edge_case_rows_and_conflicting_columns_without_broadcast(
    spark, replaced
):
    filler = "word " * 100_000 + "x" * 100_000
    value = "078-05-1120"
    rows = [
        (None, value),
        (None, "clean"),
        (1, f"{filler} {value}"),
        (1, f"{value} " * 2000),
        (2, value),
        (2, value),
    ]
    column_names = ["row", "result", "kind", "replacements"]
    with configured(spark, {BROADCAST_BYTES_CONF: "0"}):
        result_df = replace_personal_data(
            with_conflicting_columns(documents(spark, rows), *column_names, "spans"),
            KEY,
        )
    expected = [
        (doc_id, text.replace(value, surrogate(replaced, value)), *column_names)
        for doc_id, text in rows
    ]
    assert sorted(collect_tuples(result_df.drop("spans")), key=repr) == sorted(
        expected, key=repr
    )
    assert (
        not uses_python_udf(result_df)
        and replace_personal_data(documents(spark, []), KEY).count() == 0
    )
