"""CSV exchange files: the enzyme-action extract and fingerprint exports.

Writers keep values byte-exact: no trimming of leading or trailing white
space, RFC-4180 quoting for commas, quotes and line breaks, UTF-8.  A null
is an empty field and reads back as null.  Readers bind columns by header
name (every field read as text, then selected and cast by name), never by
position.  Each write replaces the target folder as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pharmgraph.operators.drugs import ENZYME_ACTION_COLUMNS
from pharmgraph.operators.natural_products import known_inchi_keys, np_fingerprints
from pharmgraph.operators.structures import chembl_fingerprints

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "lineSep": "\n",
}
_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

# The enzyme-action staging table loads every extract column except tax_id.
ENZYME_STAGING_COLUMNS = tuple(c for c in ENZYME_ACTION_COLUMNS if c != "tax_id")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a header CSV folder at ``path``, replacing earlier output."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_csv_by_header(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Read a header CSV folder as text columns, bound to ``columns`` by header name.

    A column missing from the header fails the read.
    """
    raw = spark.read.options(**_READ_OPTIONS).csv(path)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return raw.select(*[F.col(f"`{c}`") for c in columns])


def export_enzyme_actions(actions: DataFrame, path: str) -> None:
    """Write the ten-column enzyme-action extract."""
    write_csv(actions.select(*ENZYME_ACTION_COLUMNS), path)


def read_enzyme_actions(spark: SparkSession, path: str) -> DataFrame:
    """Read the ten-column extract back, by header name."""
    return read_csv_by_header(spark, path, ENZYME_ACTION_COLUMNS)


def load_enzyme_action_staging(spark: SparkSession, path: str) -> DataFrame:
    """Load the extract into the nine-column staging shape (tax_id is not loaded)."""
    return read_csv_by_header(spark, path, ENZYME_ACTION_COLUMNS).select(*ENZYME_STAGING_COLUMNS)


FINGERPRINT_COLUMNS = ("source", "molregno", "standard_inchi", "standard_inchi_key", "fingerprint")
NP_FINGERPRINT_COLUMNS = ("source", "np_id", "chembl_id", "np_inchi", "np_inchi_key", "fingerprint")
_VECTOR = T.ArrayType(T.ByteType())


def export_fingerprints(rows: DataFrame, path: str, columns: tuple[str, ...] = FINGERPRINT_COLUMNS) -> None:
    """Write fingerprint rows with the vector as a JSON list such as ``[0,1,0]``."""
    write_csv(rows.select(*columns).withColumn("fingerprint", F.to_json("fingerprint")), path)


def read_np_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """Read natural-product fingerprint rows back."""
    rows = read_csv_by_header(spark, path, NP_FINGERPRINT_COLUMNS)
    return rows.withColumn("fingerprint", F.from_json("fingerprint", _VECTOR))


def read_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """Read fingerprint rows back, parsing the JSON list into ``array<tinyint>``."""
    return read_csv_by_header(spark, path, FINGERPRINT_COLUMNS).select(
        "source",
        F.col("molregno").cast("bigint").alias("molregno"),
        "standard_inchi",
        "standard_inchi_key",
        F.from_json(F.col("fingerprint"), _VECTOR).alias("fingerprint"),
    )


# Text tokens that pandas' read_csv treats as missing by default (its documented
# ``na_values`` list); a structures CSV is read with the same rule.
PANDAS_NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

STRUCTURE_COLUMNS = ("molregno", "molfile", "standard_inchi", "standard_inchi_key")
NP_RAW_COLUMNS = ("np_id", "standard_inchi", "InChI")
NP_RAW_OPTIONAL = ("chembl_id", "standard_inchi_key")


def read_structures_csv(
    spark: SparkSession,
    path: str,
    columns: tuple[str, ...] = STRUCTURE_COLUMNS,
    optional: tuple[str, ...] = (),
) -> DataFrame:
    """Read a header CSV of structures (quoted multi-line molblocks) by column name.

    Every text field equal to one of ``PANDAS_NA_TOKENS`` becomes null;
    ``'n.a.'`` is kept.  Required ``columns`` must be in the header;
    ``optional`` columns absent from it come back as all-null columns.
    A molblock's blank first line and its white space are preserved.
    """
    raw = spark.read.options(**_READ_OPTIONS).csv(path)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")

    def text(c: str):
        if c not in raw.columns:
            return F.lit(None).cast("string").alias(c)
        v = F.col(f"`{c}`")
        return F.when(~v.isin(*PANDAS_NA_TOKENS), v).alias(c)

    out = raw.select(*[text(c) for c in (*columns, *optional)])
    if "molregno" in out.columns:
        out = out.withColumn("molregno", F.col("molregno").try_cast("bigint"))
    return out


def fingerprint_structures_csv(spark: SparkSession, structures_path: str, out_path: str) -> DataFrame:
    """Fingerprint the molecules of a structures CSV, write them as a CSV and read that back.

    Earlier output at ``out_path`` is replaced.
    """
    rows = read_structures_csv(spark, structures_path)
    molecules = rows.select("molregno", F.struct("molfile", "standard_inchi", "standard_inchi_key").alias("molecule_structures"))
    export_fingerprints(chembl_fingerprints(molecules), out_path)
    return read_fingerprints(spark, out_path)


def fingerprint_natural_products_csv(
    spark: SparkSession, products_path: str, molecules: DataFrame, out_path: str, unresolved_path: str
) -> DataFrame:
    """Fingerprint the natural products of a CSV against known molecules, write them as a CSV and read that back.

    Missing structure keys are repaired.  Products whose structure no readable
    molecule has are written to ``unresolved_path``.  Earlier output is replaced.
    """
    products = read_structures_csv(spark, products_path, NP_RAW_COLUMNS, NP_RAW_OPTIONAL).withColumnRenamed("InChI", "inchi")
    rows, unresolved = np_fingerprints(products, chembl_fingerprints(molecules), known_inchi_keys(molecules))
    write_csv(unresolved, unresolved_path)
    export_fingerprints(rows, out_path, NP_FINGERPRINT_COLUMNS)
    return read_np_fingerprints(spark, out_path)


def export_structures(molecules: DataFrame, path: str) -> None:
    """Write (molregno, molfile, standard_inchi, standard_inchi_key) as a header CSV."""
    s = F.col("molecule_structures")
    write_csv(
        molecules.select(
            F.col("molregno").cast("string").alias("molregno"),
            s["molfile"].alias("molfile"),
            s["standard_inchi"].alias("standard_inchi"),
            s["standard_inchi_key"].alias("standard_inchi_key"),
        ),
        path,
    )
