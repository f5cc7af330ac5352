"""Drug export → identifiers, enzymes and one row per enzyme action.

Works on the ``drug`` struct produced by ``sources.drug_xml``.  All steps
are array expressions and ``explode``: one narrow stage, no shuffle.
Empty text becomes null; other text is kept exactly as decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmgraph.functions.columns import null_if_empty

ENZYME_ACTION_COLUMNS = (
    "drugbank_id",
    "drug_name",
    "chembl_id",
    "enzyme_name",
    "uniprot_id",
    "gene_name",
    "action",
    "organism",
    "tax_id",
    "source",
)


def _identifiers(drug: F.Column) -> list[F.Column]:
    primary = F.get(F.filter(drug.getField("drugbank-id"), lambda x: x["_primary"] == "true"), 0)
    chembl = F.get(
        F.filter(
            drug.getField("external-identifiers").getField("external-identifier"),
            lambda x: x["resource"] == "ChEMBL",
        ),
        0,
    )
    return [
        null_if_empty(primary["_VALUE"]).alias("drugbank_id"),
        null_if_empty(F.get(drug["name"], 0)).alias("drug_name"),
        null_if_empty(chembl["identifier"]).alias("chembl_id"),
    ]


def drug_identifiers(drugs: DataFrame, *columns: str) -> DataFrame:
    """(drugbank_id, drug_name, chembl_id) of every top-level drug row, after the given columns of the row."""
    return drugs.select(*columns, *_identifiers(F.col("drug")))


def drug_enzymes(drugs: DataFrame, *columns: str) -> DataFrame:
    """One row per enzyme that has a polypeptide, using its first polypeptide.

    Columns: the given columns of the row, drugbank_id, drug_name, chembl_id, enzyme_name, organism,
    tax_id, uniprot_id, gene_name, actions (texts in order, empty → null;
    empty list when the enzyme lists no action).
    """
    d = F.col("drug")
    per_enzyme = drugs.select(*columns, *_identifiers(d), F.explode(d["enzymes"]["enzyme"]).alias("e"))
    e = F.col("e")
    pp, organism = F.get(e["polypeptide"], 0), F.get(e["organism"], 0)
    return per_enzyme.filter(pp.isNotNull()).select(
        *columns,
        "drugbank_id",
        "drug_name",
        "chembl_id",
        null_if_empty(F.get(e["name"], 0)).alias("enzyme_name"),
        null_if_empty(organism["_VALUE"]).alias("organism"),
        null_if_empty(organism.getField("_ncbi-taxonomy-id")).alias("tax_id"),
        null_if_empty(pp["_id"]).alias("uniprot_id"),
        null_if_empty(F.get(pp.getField("gene-name"), 0)).alias("gene_name"),
        F.transform(
            F.coalesce(e["actions"]["action"], F.array().cast("array<string>")), null_if_empty
        ).alias("actions"),
    )


def drug_enzyme_actions(drugs: DataFrame, *columns: str) -> DataFrame:
    """The enzyme-action extract: one row per action, 'unknown' when none is listed.

    Columns: the given columns of the row, then in export order drugbank_id, drug_name, chembl_id, enzyme_name,
    uniprot_id, gene_name, action, organism, tax_id, source ('drugbank').
    Repeated drug rows repeat their actions.
    """
    enz = drug_enzymes(drugs, *columns)
    actions = F.when(F.size("actions") > 0, F.col("actions")).otherwise(F.array(F.lit("unknown")))
    return enz.select(
        *columns,
        "drugbank_id",
        "drug_name",
        "chembl_id",
        "enzyme_name",
        "uniprot_id",
        "gene_name",
        F.explode(actions).alias("action"),
        "organism",
        "tax_id",
        F.lit("drugbank").alias("source"),
    )


def drug_chembl_id_conflicts(drugs: DataFrame) -> DataFrame:
    """Drugs whose ChEMBL link the extract resolves by rule rather than by the data.

    The extract takes the first identifier whose resource is exactly
    'ChEMBL'.  Reported here: drugs with several distinct exact ChEMBL ids
    (``several_exact``: all but the first are ignored) and drugs with no
    exact one but a resource that is 'ChEMBL' up to case and surrounding
    white space (``case_variant_only``: the drug gets no ChEMBL id).
    Columns: drugbank_id, drug_name, chembl_id (as extracted), reason,
    exact_ids and variant_ids (identifiers in document order).  Per-row
    array expressions only; no shuffle.
    """
    d = F.col("drug")
    ext = F.coalesce(
        d.getField("external-identifiers").getField("external-identifier"),
        F.array().cast("array<struct<resource:string,identifier:string>>"),
    )
    exact = F.transform(F.filter(ext, lambda x: x["resource"] == "ChEMBL"), lambda x: x["identifier"])
    variants = F.transform(
        F.filter(
            ext, lambda x: (F.lower(F.trim(x["resource"])) == "chembl") & (x["resource"] != "ChEMBL")
        ),
        lambda x: x["identifier"],
    )
    reason = F.when(F.size(F.array_distinct(exact)) > 1, "several_exact").when(
        (F.size(exact) == 0) & (F.size(variants) > 0), "case_variant_only"
    )
    return (
        drugs.select(*_identifiers(d), reason.alias("reason"), exact.alias("exact_ids"), variants.alias("variant_ids"))
        .filter(F.col("reason").isNotNull())
    )
