"""Drug export parsing, enzyme actions and their CSV exchange."""

from __future__ import annotations

from collections import Counter

import pytest

from pharmgraph.operators import drugs as X
from pharmgraph.operators import interactions as E
from pharmgraph.plans import jobs
from pharmgraph.sources import csv_io
from pharmgraph.sources.drug_xml import malformed_drugs, parse_drugs, read_drug_export
from pharmgraph.sources.tables import load_table
from tests.conftest import as_multiset

# An invented drug record covering the paths the extract reads.
DRUG_1 = """<drug type="small molecule">
  <drugbank-id>OLD1</drugbank-id><drugbank-id primary="true">DB1</drugbank-id><name>Alpha</name>
  <external-identifiers>
    <external-identifier><resource>PubChem</resource><identifier>9</identifier></external-identifier>
    <external-identifier><resource>chembl</resource><identifier>CHEMBL7</identifier></external-identifier>
    <external-identifier><resource>ChEMBL</resource><identifier>CHEMBL1</identifier></external-identifier>
    <external-identifier><resource>ChEMBL</resource><identifier>CHEMBL99</identifier></external-identifier>
  </external-identifiers>
  <pathways><pathway><drugs><drug><drugbank-id primary="true">DBX</drugbank-id><name>Nested</name></drug></drugs></pathway></pathways>
  <enzymes>
    <enzyme><name>E1</name><organism ncbi-taxonomy-id="9606">Humans</organism>
      <actions><action>substrate</action><action>inhibitor</action></actions>
      <polypeptide id="P1"><gene-name>G1</gene-name></polypeptide>
      <polypeptide id="P9"><gene-name>G9</gene-name></polypeptide></enzyme>
    <enzyme><name>E2</name><organism>Humans</organism><actions/>
      <polypeptide id="P2"><gene-name/></polypeptide></enzyme>
    <enzyme><name>E3</name><actions><action>inducer</action></actions></enzyme>
    <enzyme><name>E4</name><actions><action/></actions><polypeptide/></enzyme>
    <enzyme><name> Spaced &amp; Co </name><actions><action> Inhibitor</action></actions><polypeptide id="P5"/></enzyme>
  </enzymes>
</drug>"""
DRUG_2 = '<drug type="biotech"><drugbank-id primary="true">DB2</drugbank-id><name>Beta</name><enzymes/></drug>'

EXPECTED = [
    ("DB1", "Alpha", "CHEMBL1", "E1", "P1", "G1", "substrate", "Humans", "9606", "drugbank"),
    ("DB1", "Alpha", "CHEMBL1", "E1", "P1", "G1", "inhibitor", "Humans", "9606", "drugbank"),
    ("DB1", "Alpha", "CHEMBL1", "E2", "P2", None, "unknown", "Humans", None, "drugbank"),
    ("DB1", "Alpha", "CHEMBL1", "E4", None, None, None, None, None, "drugbank"),
    ("DB1", "Alpha", "CHEMBL1", " Spaced & Co ", "P5", None, " Inhibitor", None, None, "drugbank"),
]


def _drugs(spark, repeat_first=False):
    rows = [(1, DRUG_1), (2, DRUG_2)] + ([(3, DRUG_1)] if repeat_first else [])
    return parse_drugs(spark.createDataFrame(rows, "drug_seq long, xml string"))


def _export_file(folder, records):
    path = folder / "export.xml"
    body = "\n".join(records)
    path.write_text(f'<?xml version="1.0" encoding="UTF-8"?>\n<drugbank version="1">\n{body}\n</drugbank>\n', encoding="utf-8")
    return str(path)


def test_whole_export_file_reads_top_level_drugs_only(spark, tmp_path):
    drugs = read_drug_export(spark, _export_file(tmp_path, [DRUG_1, DRUG_2]))
    assert sorted(r.drugbank_id for r in X.drug_identifiers(drugs).collect()) == ["DB1", "DB2"]
    assert as_multiset(X.drug_enzyme_actions(drugs).collect()) == as_multiset(EXPECTED)


def test_whole_export_file_equals_the_record_table(spark, sf0001, tmp_path):
    table = load_table(spark, sf0001, "drug_xml")
    records = [r.xml for r in table.orderBy("drug_seq").collect()]
    from_file = X.drug_enzyme_actions(read_drug_export(spark, _export_file(tmp_path, records)))
    from_rows = X.drug_enzyme_actions(parse_drugs(table))
    assert as_multiset(from_file.collect()) == as_multiset(from_rows.collect())


def test_identifiers_ignore_nested_drugs_and_case_variants(spark):
    rows = [tuple(r) for r in X.drug_identifiers(_drugs(spark)).collect()]
    assert sorted(rows) == [("DB1", "Alpha", "CHEMBL1"), ("DB2", "Beta", None)]


def test_enzyme_actions_match_the_worked_example(spark):
    got = X.drug_enzyme_actions(_drugs(spark)).collect()
    assert as_multiset(got) == as_multiset(EXPECTED)


def test_repeated_drug_rows_repeat_their_actions(spark):
    got = X.drug_enzyme_actions(_drugs(spark, repeat_first=True)).count()
    assert got == 2 * len(EXPECTED)


def test_enzymes_keep_first_polypeptide_and_action_lists(spark):
    rows = {r.enzyme_name: r for r in X.drug_enzymes(_drugs(spark)).collect()}
    assert set(rows) == {"E1", "E2", "E4", " Spaced & Co "}
    assert rows["E1"].uniprot_id == "P1" and rows["E1"].actions == ["substrate", "inhibitor"]
    assert rows["E2"].actions == [] and rows["E4"].actions == [None]


def test_routing_is_exact(spark):
    routed = E.route_enzyme_actions(X.drug_enzyme_actions(_drugs(spark))).collect()
    assert sorted((r.action, r.route) for r in routed) == [("inhibitor", "effect"), ("substrate", "metabolism")]


def test_enzyme_csv_round_trip_is_exact(spark, tmp_path):
    rows = X.drug_enzyme_actions(_drugs(spark))
    # invented awkward values: commas, quotes, line breaks, outer spaces, accents
    odd = spark.createDataFrame(
        [(" DB9 ", 'Gamma, "quoted"', None, "line\nbreak", "P9", "Gène", "inhibitor", "Humans ", "1", "drugbank")],
        rows.schema,
    )
    data = rows.unionByName(odd)
    path = str(tmp_path / "enzyme_csv")
    csv_io.export_enzyme_actions(data, path)
    csv_io.export_enzyme_actions(data, path)  # a rerun replaces the folder
    back = csv_io.read_enzyme_actions(spark, path)
    assert back.columns == list(X.ENZYME_ACTION_COLUMNS)
    assert as_multiset(back.collect()) == as_multiset(data.collect())
    staged = csv_io.load_enzyme_action_staging(spark, path)
    assert "tax_id" not in staged.columns and staged.filter("source != 'drugbank'").count() == 0


def test_fingerprint_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [("chembl", 1, " InChI=1S/a,b ", "KEY-1", [0, 1] * 8), ("chembl", 2, None, "ключ", None)],
        "source string, molregno long, standard_inchi string, standard_inchi_key string, fingerprint array<tinyint>",
    )
    path = str(tmp_path / "fp_csv")
    csv_io.export_fingerprints(df, path)
    csv_io.export_fingerprints(df, path)
    back = csv_io.read_fingerprints(spark, path)
    assert back.schema == df.schema
    assert as_multiset(back.collect()) == as_multiset(df.collect())


def test_structures_csv_keeps_molblocks_and_nulls_na_tokens(spark, tmp_path):
    from tests.molfiles import molfile

    block = molfile(["C", "O"], [(1, 2, 1)])  # blank first line, trailing newline
    path = str(tmp_path / "structures")
    rows = [("1", block, "NA", "n.a."), ("2", None, " InChI=1S/x ", "")]
    spark.createDataFrame(rows, "molregno string, molfile string, standard_inchi string, standard_inchi_key string").write.options(
        header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(path)
    back = csv_io.read_structures_csv(spark, path, optional=("chembl_id",))
    got = {r.molregno: r for r in back.collect()}
    assert got[1].molfile == block and got[1].standard_inchi is None and got[1].standard_inchi_key == "n.a."
    assert got[2].molfile is None and got[2].standard_inchi == " InChI=1S/x " and got[2].standard_inchi_key is None
    assert back.columns[-1] == "chembl_id" and got[1].chembl_id is None


def test_structures_round_trip_of_the_molecules_table(spark, sf0001):
    from pharmgraph.plans import jobs
    from pharmgraph.sources.tables import load_table

    back = jobs.structures_csv_roundtrip(spark, sf0001).collect()
    mols = load_table(spark, sf0001, "molecules").collect()
    expected = [
        (m.molregno, *(tuple(m.molecule_structures) if m.molecule_structures else (None, None, None)))
        for m in mols
    ]
    assert as_multiset(back) == as_multiset(expected)


# Invented records: a drug linked only through a lower-case resource name.
DRUG_3 = (
    '<drug><drugbank-id primary="true">DB3</drugbank-id><name>Gamma</name><external-identifiers>'
    "<external-identifier><resource> chembl</resource><identifier>CHEMBL3</identifier></external-identifier>"
    "</external-identifiers></drug>"
)


def test_chembl_id_conflicts_of_hand_made_records(spark):
    rows = [(1, DRUG_1), (2, DRUG_2), (3, DRUG_3)]
    drugs = parse_drugs(spark.createDataFrame(rows, "drug_seq long, xml string"))
    got = sorted(tuple(r) for r in X.drug_chembl_id_conflicts(drugs).collect())
    assert got == [
        ("DB1", "Alpha", "CHEMBL1", "several_exact", ["CHEMBL1", "CHEMBL99"], ["CHEMBL7"]),
        ("DB3", "Gamma", None, "case_variant_only", [], ["CHEMBL3"]),
    ]


def _conflicts_by_element_tree(records):
    """The same report computed with Python's ElementTree, one record at a time."""
    import xml.etree.ElementTree as ET

    def text(el):
        return el.text if el is not None and el.text else None

    out = []
    for xml in records:
        root = ET.fromstring(xml)
        pairs = [
            (text(e.find("resource")), text(e.find("identifier")))
            for e in root.findall("external-identifiers/external-identifier")
        ]
        exact = [i for r, i in pairs if r == "ChEMBL"]
        variants = [i for r, i in pairs if r is not None and r.strip(" ").lower() == "chembl" and r != "ChEMBL"]
        if len(set(exact)) > 1:
            out.append(("several_exact", tuple(exact), tuple(variants)))
        elif not exact and variants:
            out.append(("case_variant_only", tuple(exact), tuple(variants)))
    return Counter(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chembl_id_conflicts_match_element_tree(spark, data_root, folder):
    table = load_table(spark, f"{data_root}/{folder}", "drug_xml")
    expected = _conflicts_by_element_tree([r.xml for r in table.collect()])
    assert sum(expected.values()) > 0

    def blank(ids):
        return tuple(i if i else None for i in ids)

    got = Counter(
        (r.reason, blank(r.exact_ids), blank(r.variant_ids))
        for r in X.drug_chembl_id_conflicts(parse_drugs(table)).collect()
    )
    assert got == expected


def test_malformed_records_are_listed(spark):
    # Invented records: the second one is cut off.
    rows = [(1, DRUG_1), (2, DRUG_1[:900]), (3, None), (4, DRUG_2)]
    records = spark.createDataFrame(rows, "drug_seq long, xml string")
    assert [tuple(r) for r in malformed_drugs(records).collect()] == [rows[1]]
    assert {r.drugbank_id for r in X.drug_enzyme_actions(parse_drugs(records)).collect()} == {"DB1"}


def test_first_of_a_repeated_element_counts(spark):
    # An invented record with elements given twice.
    xml = """<drug><drugbank-id primary="true">D</drugbank-id><name>First</name><name>Second</name><enzymes><enzyme>
      <name>E1</name><name>E2</name><organism ncbi-taxonomy-id="1">A</organism><organism ncbi-taxonomy-id="2">B</organism>
      <polypeptide id="P"><gene-name>G1</gene-name><gene-name>G2</gene-name></polypeptide></enzyme></enzymes></drug>"""
    row = X.drug_enzyme_actions(parse_drugs(spark.createDataFrame([(1, xml)], "drug_seq long, xml string"))).first()
    assert (row.drug_name, row.enzyme_name, row.organism, row.tax_id, row.gene_name) == ("First", "E1", "A", "1", "G1")


def test_export_and_load_leave_each_other_alone(spark, sf0001):
    exported = jobs.enzyme_action_csv_export(spark, sf0001)
    loaded = jobs.enzyme_action_load(spark, sf0001)
    assert exported.count() == loaded.count() > 0
    assert as_multiset(exported.drop("tax_id").collect()) == as_multiset(loaded.collect())
