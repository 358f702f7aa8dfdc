"""Raw export, text and workbook files, all made up for these tests, against expected values written by hand."""

import base64
import io
import json
import zipfile

import pytest

from ledgerflow.operators import datafiles, envelopes
from ledgerflow.plans import datafiles as datafile_jobs
from ledgerflow.plans import envelopes as envelope_jobs
from ledgerflow.sources.textfiles import file_values

FILES = "file_name string, content string"


def _export(day, **data):
    return json.dumps({"export_date": day, "record_counts": {}, "data": data})


def _deal(key, amount, created="2024-01-05", **more):
    return {"opportunity_id": key, "name": "n", "customer": "c", "product": "p", "amount": amount, "probability": 50, "stage": "Proposal",
            "region": "EMEA", "sales_rep": "r", "created_date": created, "close_date": "2024-02-01", "actual_revenue": 0, "notes": "x",
            "last_modified": "2024-01-06"} | more


@pytest.fixture(scope="module")
def exports(spark):
    rows = [
        ("b.json", _export("2024-02-01", opportunities=[_deal("1", "200000", currency="EUR"), _deal("2", 5, created="soon"), _deal(None, 5)], tickets=[{"id": 1}])),
        ("a.json", _export("2024-03-01", opportunities=[_deal("1", 10), _deal("3", 150000), _deal("3", 150001)], feedback=[], inventory=None)),
        ("c.json", _export("2024-04-01", opportunities=[{}, {}, None, _deal("1", None)])),
        ("cut.json", _export("2024-04-01", opportunities=[_deal("9", 1)])[:-40]),
        ("blank.json", "\n"), ("none.json", None), ("list.json", "[1, 2]"), ("undated.json", _export("soon", opportunities=[_deal("8", 1)])),
    ]
    return spark.createDataFrame(rows, FILES)


def test_held_back_batches_do_not_load(spark, exports, tmp_path):
    """The last file's batch is mostly empty: its version of deal 1 stays out, and the one before counts."""
    rows = envelope_jobs.load_through_staging(spark, exports, str(tmp_path)).collect()
    assert [tuple(r) for r in rows] == [("opportunities", "2024-01", 2, 1)]


def test_fields_and_types(spark, exports):
    records = envelopes.envelope_records(envelopes.open_envelopes(exports))
    found = {(r.entity, r.field): r for r in envelopes.field_drift(records).collect()}
    amount, currency, ticket = found["opportunities", "amount"], found["opportunities", "currency"], found["tickets", "id"]
    assert (amount.records, amount.present, amount.files, amount.types, amount.mixed, amount.expected) == (10, 7, 3, ["null", "number", "string"], True, True)
    assert (currency.present, currency.types, currency.expected, str(currency.first_export_date)) == (1, ["null", "string"], False, "2024-02-01")
    assert (ticket.records, ticket.types, ticket.mixed) == (1, ["number"], False)


@pytest.fixture(scope="module")
def uploads(spark):
    numbers = "\n".join(f"{n},x" for n in [1, "1.0", 2, 3, 2, 3, 1000])
    rows = [
        ("n.csv", f"a,b\n{numbers}\n"),
        ("q.csv", 'id,note\r\n1,"two\nlines, ""quoted"""\r\n\r\n2\r\nNA,n/a\r\nNA,NULL\r\n'),
        ("head.csv", "a,b\n"), ("open.csv", 'a,b\n1,"x\n'), ("long.csv", "a\n1,2\n"), ("empty.csv", ""), ("note.txt", "a\n1"), ("null.csv", None),
        ("j.json", '[{"a": 1, "b": {"y": 1, "x": 2}}, {"a": "1.0", "b": {"x": 2, "y": 1}}, {"a": null, "b": true, "c": "NA"}]'),
        ("o.json", '{"a": 1}'), ("cut.json", '[{"a": 1}, {"a"'), ("none.json", "[]"),
    ]
    return spark.createDataFrame(rows, FILES).repartition(3)


def test_column_profiles(uploads):
    found = {(r.file_name, r.column_name): tuple(r)[3:] for r in datafiles.column_profiles(file_values(uploads)).collect()}
    assert found == {
        ("n.csv", "a"): (True, ["number"], 0, 4, 1, ["outliers"], 7),
        ("n.csv", "b"): (False, ["string"], 0, 1, None, [], 7),
        ("q.csv", "id"): (True, ["null", "number"], 2, 2, 0, ["missing"], 4),
        ("q.csv", "note"): (False, ["null", "string"], 3, 1, None, ["missing"], 4),
        ("head.csv", "a"): (False, [], 0, 0, None, [], 0),
        ("head.csv", "b"): (False, [], 0, 0, None, [], 0),
        ("j.json", "a"): (True, ["null", "number"], 1, 1, 0, ["missing"], 3),
        ("j.json", "b"): (False, ["boolean", "object"], 0, 2, None, [], 3),
        ("j.json", "c"): (False, ["null", "string"], 2, 1, None, ["missing"], 3),
    }


def test_file_scores_and_reports(spark, uploads, tmp_path):
    quality = {r.file_name: tuple(r)[1:] for r in datafile_jobs.check_files(uploads, str(tmp_path / "run"))[1].collect()}
    assert quality["n.csv"] == (False, 7, 2, 0, 3, 1, 2, 84.9)
    assert quality["q.csv"] == (False, 4, 2, 5, 1, 0, 3, 65.0)
    assert quality["head.csv"] == (False, 0, 2, 0, 0, 0, 0, 100.0)
    assert quality["j.json"] == (False, 3, 3, 3, 1, 0, 3, 65.0)
    assert all(quality[name] == (True,) + (None,) * 7 for name in set(quality) - {"n.csv", "q.csv", "head.csv", "j.json"})
    reports = {r.file_name: r for r in spark.read.json(str(tmp_path / "run" / "reports")).collect()}
    assert len(reports) == 12
    assert [c.column_name for c in reports["q.csv"].columns] == ["id", "note"]


def _workbook():
    space = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {space} xmlns:r="{rels}"><sheets><sheet name="R&amp;D" r:id="r2"/><sheet name="Blank" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships><Relationship Id="r1" Type="{rels}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="r2" Type="{rels}/worksheet" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {space}><si><t> N/A </t></si><si><r><t>two </t></r><r><t>runs</t></r><rPh><t>no</t></rPh></si><si><t/></si></sst>",
        "xl/styles.xml": f'<styleSheet {space}><numFmts><numFmt numFmtId="164" formatCode="0.0&quot; days&quot;"/><numFmt numFmtId="165" formatCode="[h]:mm"/></numFmts>'
        '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f"<worksheet {space}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f'<worksheet {space}><sheetData><row r="2"><c r="A2" t="s"><v>0</v></c><c r="AB2" t="s"><v>1</v></c><c t="s"><v>2</v></c></row>'
        '<row><c s="1"><v>45000</v></c><c s="2"><v>1.50</v></c><c s="3"><v>0.5</v></c><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c><c s="1"/>'
        '<c t="str"><f>A1</f><v>0042</v></c><c t="inlineStr"><is><t>é</t></is></c></row></sheetData></worksheet>',
    }
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return held.getvalue()


def _book(tables):
    """A small workbook of texts and numbers, by sheet name; None leaves a cell out."""
    space = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as archive:
        names = "".join(f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(tables))
        links = "".join(f'<Relationship Id="r{i}" Type="{rels}/worksheet" Target="worksheets/s{i}.xml"/>' for i in range(len(tables)))
        archive.writestr("xl/workbook.xml", f'<workbook {space} xmlns:r="{rels}"><sheets>{names}</sheets></workbook>')
        archive.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{links}</Relationships>")
        for i, rows in enumerate(tables.values()):
            text = "".join(
                f'<row r="{row_no}">' + "".join(
                    "<c/>" if v is None else f'<c t="inlineStr"><is><t>{v}</t></is></c>' if v in "abcdefgh" or len(v) > 3 else f"<c><v>{v}</v></c>" for v in row
                ) + "</row>"
                for row_no, row in rows.items()
            )
            archive.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {space}><sheetData>{text}</sheetData></worksheet>")
    return base64.b64encode(held.getvalue()).decode()
