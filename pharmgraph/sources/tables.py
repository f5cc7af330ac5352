"""Declared schemas of the raw input tables, and conforming scans.

Every input is read with its declared columns only (so Parquet scans prune
everything else), bound to those columns by name at every nesting level and
cast to the declared types.  A missing declared column fails the job.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DEC92 = T.DecimalType(9, 2)
_DEC32 = T.DecimalType(3, 2)


def _s(name: str) -> T.StructField:
    return T.StructField(name, T.StringType())


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype)


MOLECULE_PROPERTIES = T.StructType(
    [
        _f("mw_freebase", _DEC92),
        _f("full_mwt", _DEC92),
        _f("alogp", _DEC92),
        _f("hba", T.IntegerType()),
        _f("hbd", T.IntegerType()),
        _f("psa", _DEC92),
        _f("rtb", T.IntegerType()),
        _f("aromatic_rings", T.IntegerType()),
        _f("heavy_atoms", T.IntegerType()),
        _f("num_ro5_violations", T.IntegerType()),
        _f("qed_weighted", _DEC32),
        _f("np_likeness_score", _DEC32),
    ]
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "molecules": T.StructType(
        [
            _f("molregno", T.LongType()),
            _s("chembl_id"),
            _s("pref_name"),
            _s("molecule_type"),
            _f("max_phase", T.IntegerType()),
            _f("natural_product", T.IntegerType()),
            _f(
                "molecule_structures",
                T.StructType([_s("molfile"), _s("standard_inchi"), _s("standard_inchi_key")]),
            ),
            _f("molecule_properties", MOLECULE_PROPERTIES),
            _f(
                "molecule_synonyms",
                T.ArrayType(T.StructType([_s("syn_type"), _s("synonyms")])),
            ),
            _f("atc_classifications", T.ArrayType(T.StringType())),
        ]
    ),
    "compound_records": T.StructType(
        [
            _f("record_id", T.LongType()),
            _f("molregno", T.LongType()),
            _f("doc_id", T.LongType()),
            _f("src_id", T.IntegerType()),
            _s("compound_key"),
            _s("compound_name"),
        ]
    ),
    "drug_mechanism": T.StructType(
        [
            _f("mec_id", T.LongType()),
            _f("record_id", T.LongType()),
            _f("molregno", T.LongType()),
            _s("mechanism_of_action"),
            _f("tid", T.LongType()),
            _s("action_type"),
            _f("direct_interaction", T.IntegerType()),
            _f("molecular_mechanism", T.IntegerType()),
            _f("disease_efficacy", T.IntegerType()),
            _s("mechanism_comment"),
        ]
    ),
    "metabolism": T.StructType(
        [
            _f("met_id", T.LongType()),
            _f("drug_record_id", T.LongType()),
            _f("substrate_record_id", T.LongType()),
            _f("metabolite_record_id", T.LongType()),
            _f("enzyme_tid", T.LongType()),
            _s("enzyme_name"),
            _s("organism"),
            _f("tax_id", T.LongType()),
            _s("met_conversion"),
            _s("met_comment"),
        ]
    ),
    "drug_xml": T.StructType([_f("drug_seq", T.LongType()), _s("xml")]),
    "np_compounds": T.StructType(
        [
            _s("np_id"),
            _s("standard_inchi"),
            _s("inchi"),
            _s("chembl_id"),
            _s("standard_inchi_key"),
            _f("org_ids", T.ArrayType(T.StringType())),
        ]
    ),
    "np_activities": T.StructType(
        [
            _f("activity_id", T.LongType()),
            _s("np_id"),
            _s("target_id"),
            _s("target_name"),
            _s("target_type"),
            _s("target_chembl_id"),
            _s("activity_type"),
            _s("activity_relation"),
            _f("activity_value", T.DoubleType()),
            _s("activity_units"),
            _s("reference"),
        ]
    ),
    "targets": T.StructType(
        [
            _f("tid", T.LongType()),
            _s("chembl_id"),
            _s("pref_name"),
            _s("target_type"),
            _s("organism"),
            _f("tax_id", T.LongType()),
            _f("species_group_flag", T.IntegerType()),
            _f(
                "components",
                T.ArrayType(
                    T.StructType(
                        [
                            _f("component_id", T.LongType()),
                            _s("accession"),
                            _s("component_type"),
                            _s("description"),
                            _s("organism"),
                            _f("tax_id", T.LongType()),
                            _f("protein_class_ids", T.ArrayType(T.LongType())),
                        ]
                    )
                ),
            ),
            _f(
                "relations",
                T.ArrayType(
                    T.StructType([_f("related_tid", T.LongType()), _s("relationship")])
                ),
            ),
        ]
    ),
    "target_types": T.StructType([_s("target_type"), _s("parent_type"), _s("target_desc")]),
    "protein_classification": T.StructType(
        [
            _f("protein_class_id", T.LongType()),
            _f("parent_id", T.LongType()),
            _s("pref_name"),
            _s("short_name"),
            _f("class_level", T.IntegerType()),
        ]
    ),
    "atc_classification": T.StructType(
        [
            _s("level5"),
            _s("level1"),
            _s("level1_description"),
            _s("level2"),
            _s("level2_description"),
            _s("level3"),
            _s("level3_description"),
            _s("level4"),
            _s("level4_description"),
            _s("who_name"),
        ]
    ),
    "species_info": T.StructType(
        [
            _s(c)
            for c in (
                "org_id",
                "org_name",
                "org_tax_id",
                "species_tax_id",
                "species_name",
                "genus_tax_id",
                "genus_name",
                "family_tax_id",
                "family_name",
                "kingdom_name",
                "kingdom_tax_id",
                "superkingdom_name",
                "superkingdom_tax_id",
            )
        ]
    ),
}

INPUT_TABLES = tuple(INPUT_SCHEMAS)


class MissingColumnError(ValueError):
    """A declared input column is absent from the table being loaded."""


def _conform(col: Column, actual: T.DataType, declared: T.DataType, path: str) -> Column:
    """Bind ``col`` to ``declared`` by field name at every level, then cast leaves."""
    if actual == declared:
        return col
    if isinstance(declared, T.StructType):
        if not isinstance(actual, T.StructType):
            raise MissingColumnError(f"{path}: expected a struct, found {actual.simpleString()}")
        have = {f.name: f.dataType for f in actual.fields}
        fields = []
        for f in declared.fields:
            if f.name not in have:
                raise MissingColumnError(f"{path}.{f.name} is missing")
            fields.append(_conform(col.getField(f.name), have[f.name], f.dataType, f"{path}.{f.name}").alias(f.name))
        return F.when(col.isNotNull(), F.struct(*fields))
    if isinstance(declared, T.ArrayType):
        if not isinstance(actual, T.ArrayType):
            raise MissingColumnError(f"{path}: expected an array, found {actual.simpleString()}")
        inner_actual, inner_declared = actual.elementType, declared.elementType
        if inner_actual == inner_declared:
            return col
        return F.transform(col, lambda x: _conform(x, inner_actual, inner_declared, f"{path}[]"))
    return col.cast(declared)


def conform(df: DataFrame, schema: T.StructType, table: str = "input") -> DataFrame:
    """Select the declared columns of ``df`` by name and cast them to ``schema``.

    Raises ``MissingColumnError`` when a declared column (or nested field) is
    absent.  Extra columns are dropped, which lets Parquet prune them.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in have:
            raise MissingColumnError(f"{table}.{f.name} is missing")
        cols.append(_conform(F.col(f"`{f.name}`"), have[f.name], f.dataType, f"{table}.{f.name}").alias(f.name))
    return df.select(*cols)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` conformed to its declared schema."""
    return conform(spark.read.parquet(f"{data_dir}/{name}.parquet"), INPUT_SCHEMAS[name], name)


def load_inputs(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = INPUT_TABLES) -> DataFrame:
    """One row per input table: its row count and number of declared columns.

    Every declared value is read and cast, so a table that lacks a declared
    column, or holds a value that isn't of the declared type, fails here
    rather than deep inside a later job.
    """
    # The combined hash makes Spark evaluate all columns; it is null for an empty table only.
    parts = [
        load_table(spark, data_dir, name)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.bit_xor(F.xxhash64("*")).alias("_values"))
        .filter((F.col("n_rows") == 0) | F.col("_values").isNotNull())
        .select(
            F.lit(name).alias("table_name"),
            F.col("n_rows"),
            F.lit(len(INPUT_SCHEMAS[name].fields)).cast("int").alias("n_columns"),
        )
        for name in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class Inputs:
    """Lazily loaded, conformed input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.data_dir, name)
        return self._cache[name]
