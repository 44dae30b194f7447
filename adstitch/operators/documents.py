"""Convert ads to and from the camelCase JSON documents stored in a search index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstitch.events import AD_COLUMNS, AD_FIELDS
from adstitch.functions.json_format import to_json_line

DOCUMENT_SCHEMA = ", ".join(f"{field.json_name} {field.type}" for field in AD_FIELDS)


def rename_to_camel_case(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({field.name: field.json_name for field in AD_FIELDS})


def rename_to_snake_case(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({field.json_name: field.name for field in AD_FIELDS})


def to_json_documents(ads: DataFrame) -> DataFrame:
    """Serialize each Ad as single-line JSON in a `document` column."""
    return rename_to_camel_case(ads.select(*AD_COLUMNS)).select(
        to_json_line(F.struct("*")).alias("document")
    )


def from_json_documents(documents: DataFrame) -> DataFrame:
    """Return the parsed Ad columns followed by the original `document`. Malformed documents fail the job."""
    ad = F.from_json("document", DOCUMENT_SCHEMA, {"mode": "FAILFAST"})
    return rename_to_snake_case(
        documents.select(ad.alias("ad"), "document").select("ad.*", "document")
    )
