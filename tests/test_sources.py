"""Landed-file readers: CSV by position, review lines, JSON arrays, listing and peeking."""

from __future__ import annotations

import gzip
import json

import pytest

from mercata.sources import files
from mercata.sources.specs import SOURCES


def test_csv_binds_by_position_and_skips_the_header(spark, tmp_path):
    # Made-up ledger export with a header whose names differ from the schema.
    path = tmp_path / "ledger.csv"
    path.write_text(
        "ID,DATE,TYPE,AMOUNT,PAY,ENTITY,REGION,ACCOUNT\n"
        'T1,2024-01-01,Sale,"1 200.50",Card,"Shop, Ltd",North\t,GL-1\n'
        'T2,,Sale,"say ""hi""",Card,Shop,,GL-2\n'
    )
    df = files.read_csv_raw(spark, str(path), SOURCES["financial_transactions"])
    rows = {r.transaction_id: r for r in df.collect()}
    assert rows["T1"].amount == "1 200.50" and rows["T1"].entity == "Shop, Ltd"
    assert rows["T1"].region == "North\t"
    assert rows["T2"].transaction_date is None and rows["T2"].region is None
    assert rows["T2"].amount == 'say "hi"'


def test_malformed_csv_row_fails_the_load(spark, tmp_path):
    # Made-up broken export: an unterminated quote with more fields than the schema.
    path = tmp_path / "bad.csv"
    path.write_text("a,b,c,d,e,f,g\nP1,X,Y,0.1,2024-01-01,2024-01-02,North,extra,fields\n")
    with pytest.raises(Exception):
        files.read_csv_raw(spark, str(path), SOURCES["promotions"]).collect()


def test_review_lines_keep_headers_and_blank_is_null(spark, tmp_path):
    path = tmp_path / "reviews.txt"
    path.write_text("REVIEW_ID\tPRODUCT_ID\nR1\tP1\n\nR2\tP2\n")
    got = [r.raw_line for r in files.read_raw_lines(spark, str(path)).collect()]
    assert got == ["REVIEW_ID\tPRODUCT_ID", "R1\tP1", None, "R2\tP2"]


def test_json_array_one_element_per_line(spark, tmp_path):
    path = tmp_path / "inventory.json"
    elements = ['{"product_id": "P1", "current_stock": 3}', '{"current_stock": "4",  "product_id": "P2"}']
    path.write_text("[" + elements[0] + "\n," + elements[1] + "\n]\n")
    got = [r.raw_data for r in files.read_json_array(spark, str(path)).collect()]
    assert got == elements


def test_json_array_in_any_layout(spark, tmp_path):
    path = tmp_path / "stores.json"
    objects = [{"store_id": "S1", "postal_code": "01144"}, {"store_id": "S2", "employee_count": 4}]
    rows = [json.dumps(o) for o in objects]
    layouts = [json.dumps(objects, indent=2), json.dumps(objects), "[\n" + ",\n".join(rows) + "\n]", "[" + "\n,".join(rows) + "]", "[\n" + ", ".join(rows) + "\n]\n"]
    for layout in layouts:
        path.write_text(layout)
        assert [json.loads(r.raw_data) for r in files.read_json_array(spark, str(path)).collect()] == objects, layout
    path.write_text('[{"store_id": "S1"}, {"store_id": ]')
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        files.read_json_array(spark, str(path)).collect()


def test_list_and_peek(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y,z,w\n1,2,3,4\n5,6,7,8\n")
    (tmp_path / "b.csv").write_text("q\n")
    listed = files.list_files(spark, str(tmp_path)).collect()
    assert [r.PATH.rsplit("/", 1)[1] for r in listed] == ["a.csv", "b.csv"]
    assert listed[0].SIZE_BYTES == len("x,y,z,w\n1,2,3,4\n5,6,7,8\n")
    peek = files.peek_file(spark, str(tmp_path / "a.csv"), ncols=3, n=2).collect()
    assert [tuple(r) for r in peek] == [("x", "y", "z"), ("1", "2", "3")]


def test_gzipped_sources_load_like_plain_ones(spark, tmp_path):
    # Made-up rows.
    names = {"promotions": "id,category,type,discount,start,end,region\nP1,Pantry,,0.1,2024-01-01,2024-01-02,North\n",
             "product_reviews": "a\tb\n\n", "inventory": '[\n{"a": 1}\n,{"a": 2}\n]\n'}
    for name, text in names.items():
        folder = tmp_path / SOURCES[name].file_name
        folder.mkdir()
        (folder / f"part-0{folder.suffix}.gz").write_bytes(gzip.compress(text.encode()))
    rows = {name: sorted(map(tuple, files.read_source(spark, str(tmp_path), SOURCES[name]).collect()), key=str) for name in names}
    assert rows["promotions"] == [("P1", "Pantry", None, "0.1", "2024-01-01", "2024-01-02", "North")]
    assert rows["product_reviews"] == [("a\tb",), (None,)]
    assert rows["inventory"] == [('{"a": 1}',), ('{"a": 2}',)]
