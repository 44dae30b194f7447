"""Detect personally identifiable information (PII) in text using column expressions.

A mention is a span of text. It refers to an entity, identified by a `kind` and a `value` normalized for
formatting and case, so `+1 (202) 555-0143` and `202-555-0143` are the same entity. Each part of a name is
a separate entity, so a family name resolves to the same entity with or without the given name.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstitch.llm.expressions import matches
from adstitch.llm.names import HONORIFICS, SCRIPTS, UNMARKED

EMAIL = "email"
IBAN = "iban"
CARD = "card"
SSN = "ssn"
IP = "ip"
PHONE = "phone"
GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"

# Number of trailing digits that identify a phone number. Earlier digits are treated as the country code.
NATIONAL_DIGITS = 10

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Earlier patterns take precedence at the same position. All quantifiers are bounded to keep matching linear.
ENTITY_PATTERNS = {
    EMAIL: r"[\p{L}\d_][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
    IBAN: r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    CARD: r"\d{4}(?:[ -]?\d{4}){3}|[2-6]\d{3}(?:\d{9,15}|[ -]\d{6}[ -]\d{4,5})",
    SSN: r"\d{3}-\d\d-\d{4}",
    IP: rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)",
    PHONE: r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:(?:[ .-]| ?\(|\) ?)?\d){7,14}"
    r"|0[1-9](?:[ .]\d\d){4}",
}

_START, _END = r"(?<![\p{L}\d])", r"(?![\p{L}\d])"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}[\p{L}\p{M}]{1,39}+"
_GIVEN_NAMES = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given.items()
    for name in names.split()
}
_GIVEN_NAME_PATTERN = f"(?:{'|'.join(_GIVEN_NAMES)})"
_FAMILY_NAME_PATTERN = r"(?:O['’])?\p{Lu}\p{Ll}[\p{L}\p{M}]{0,38}+"
_HONORIFIC_PATTERN = rf"(?:(?:{'|'.join(HONORIFICS.split())})\.? ){{1,3}}+"
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}){_START}(?:{_HONORIFIC_PATTERN}|(?={_GIVEN_NAME_PATTERN}[ -]{_FAMILY_NAME_PATTERN}))"
    rf"((?:{_GIVEN_NAME_PATTERN}[ -]){{0,3}}(?:\p{{Lu}}\. )?{_FAMILY_NAME_PATTERN}(?:-{_FAMILY_NAME_PATTERN})?)"
)
_STRUCTURED_ENTITY_PATTERN = "|".join(
    f"(?:{pattern})" for pattern in ENTITY_PATTERNS.values()
)


def extract_name_parts(text: Column) -> Column:
    """Extract the distinct lowercase parts of person names. A name must follow an honorific or start with a given name."""
    names = F.array_join(F.regexp_extract_all(text, F.lit(_PERSON_PATTERN), 1), " ")
    return F.array_distinct(
        F.transform(
            matches(names, _CAPITALISED_WORD_PATTERN), lambda part: F.lower(part)
        )
    )


def segment_pattern(has_names: Column) -> Column:
    """Return the regex for candidate mentions. In a text with person names, every capitalised word is also a candidate."""
    pattern_with_names = (
        f"{_START}(?:{_STRUCTURED_ENTITY_PATTERN}|{_CAPITALISED_WORD_PATTERN}){_END}"
    )
    return F.when(has_names, pattern_with_names).otherwise(
        f"{_START}(?:{_STRUCTURED_ENTITY_PATTERN}){_END}"
    )


def find_mentions(documents: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return one row per entity mention in the `text` column. Null text yields no rows.

    The output contains `passthrough_cols`, `has_names`, the entity's `kind` and `value`, and `number`, the
    mention's index among the matches of `segment_pattern(has_names)`.
    """
    surface_form = F.col("surface")
    names_df = documents.select(
        F.struct(*passthrough_cols).alias("kept"),
        "text",
        extract_name_parts(F.col("text")).alias("names"),
    )
    names_df = names_df.withColumn("has_names", F.size("names") > 0)
    segments = F.regexp_extract_all("text", segment_pattern(F.col("has_names")), 0)
    candidates_df = names_df.select(
        "kept", "names", "has_names", F.posexplode(segments).alias("number", "surface")
    )
    is_given_name = F.lower(surface_form).isin([name.lower() for name in _GIVEN_NAMES])
    name_kind = F.when(
        F.array_contains("names", F.lower(surface_form)),
        F.when(is_given_name, GIVEN_NAME).otherwise(FAMILY_NAME),
    )
    kind = F.coalesce(
        *(
            F.when(surface_form.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in ENTITY_PATTERNS.items()
        ),
        name_kind,
    )
    mentions_df = candidates_df.withColumn("kind", kind).filter(
        F.col("kind").isNotNull()
    )
    return mentions_df.select(
        "kept.*",
        "has_names",
        "number",
        "kind",
        _normalize_entity_value(F.col("kind"), surface_form).alias("value"),
    )


def _normalize_entity_value(kind: Column, surface_form: Column) -> Column:
    alphanumeric = F.regexp_replace(surface_form, r"[^A-Z\d]", "")
    national_number = F.right(alphanumeric, F.lit(NATIONAL_DIGITS))
    return (
        F.when(kind == PHONE, national_number)
        .when(kind.isin(IBAN, CARD, SSN), alphanumeric)
        .otherwise(F.lower(surface_form))
    )


def detect_script(value: Column) -> Column:
    """Return the `SCRIPTS` key for the first letter of `value`, defaulting to Latin."""
    return reduce(
        lambda acc, name: F.when(value.rlike(rf"^\p{{Is{name}}}"), name).otherwise(acc),
        SCRIPTS,
        F.lit("Latin"),
    )


def infer_gender(kind: Column, value: Column) -> Column:
    """Infer the likely gender from a given name lookup or a family name suffix."""
    gender_by_name = F.create_map(
        *(
            F.lit(item)
            for name, gender in _GIVEN_NAMES.items()
            for item in (name.lower(), gender)
        )
    )
    gender_suffixes = [
        (gender, suffixes)
        for script in SCRIPTS.values()
        for gender, suffixes in script.marks.items()
    ]
    suffix_cases = [
        F.when(value.rlike(f"(?:{'|'.join(suffixes.split())})$"), gender)
        for gender, suffixes in gender_suffixes
    ]
    return F.when(kind == GIVEN_NAME, gender_by_name[value]).otherwise(
        F.coalesce(*suffix_cases, F.lit(UNMARKED))
    )
