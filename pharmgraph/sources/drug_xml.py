"""Drug export records: XML text → typed nested rows.

Each input row holds one top-level ``<drug>`` element.  It is parsed with
Spark's built-in ``from_xml`` against a narrow declared schema, so only the
paths the graph needs are materialised; elements outside the schema, such as
``<drug>`` elements nested in pathways, are skipped by the parser.  Text is
decoded (``&amp;`` → ``&``) but never trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Read schema of one top-level drug element (attributes carry a leading '_',
# element text with attributes lands in '_VALUE').  Elements of which the first
# counts are arrays, as Spark would keep the last of a single value.
# '_malformed' has the text of an element that is no well-formed XML.
DRUG_SCHEMA = (
    "`drugbank-id` array<struct<_VALUE:string, _primary:string>>, "
    "name array<string>, "
    "`external-identifiers` struct<`external-identifier`:array<struct<resource:string, identifier:string>>>, "
    "enzymes struct<enzyme:array<struct<"
    "name:array<string>, "
    "organism:array<struct<_VALUE:string, `_ncbi-taxonomy-id`:string>>, "
    "actions:struct<action:array<string>>, "
    "polypeptide:array<struct<_id:string, `gene-name`:array<string>>>>>>, "
    "_malformed string"
)

XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_malformed",
}


def parse_drugs(drug_xml: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Add column ``drug``: the parsed top-level element of each row."""
    return drug_xml.withColumn("drug", F.from_xml(F.col(xml_col), DRUG_SCHEMA, XML_OPTIONS))


def malformed_drugs(drug_xml: DataFrame) -> DataFrame:
    """(drug_seq, xml) of the records that can't be parsed; the extract has no rows from them."""
    return parse_drugs(drug_xml).filter("drug._malformed is not null or (drug is null and xml is not null)").select("drug_seq", "xml")


def read_drug_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole drug export file as one row per top-level ``<drug>`` element.

    Uses the XML data source with ``rowTag='drug'``, which emits top-level
    drug elements only.  The result has the same ``drug`` column as
    ``parse_drugs``.  A single XML file is one input split; land large
    exports as Parquet (one element per row) once and use ``parse_drugs``.
    """
    raw = (
        spark.read.format("xml")
        .option("rowTag", "drug")
        .options(**XML_OPTIONS)
        .schema(DRUG_SCHEMA)
        .load(path)
    )
    return raw.select(F.struct(*[F.col(f"`{c}`") for c in raw.columns]).alias("drug"))
