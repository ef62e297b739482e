"""Reading the corpus from CSV, and replacing tables with a cascade."""

from __future__ import annotations

import os
import tempfile

from deskflow.plans import warehouse
from deskflow.sources.tables import read_corpus


def test_corpus_csv_keeps_text_exactly(spark, scratch_root):
    folder = tempfile.mkdtemp(prefix="corpus-", dir=scratch_root)
    path = os.path.join(folder, "corpus.csv")
    # Made-up corpus rows for the test, with quotes, commas, line breaks and spaces.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("row_seq,instruction,response,intent,category\n")
        fh.write('1,"Hi, ""there""\nsecond line"," spaced text ",track_order,ORDER\n')
        fh.write("2,plain,,track_order,ORDER\n")
        fh.write('3,"{{Order Number}} ok","",pay,PAYMENT\n')
    rows = read_corpus(spark, path).orderBy("row_seq").collect()
    assert [r.row_seq for r in rows] == [1, 2, 3]
    assert rows[0].instruction == 'Hi, "there"\nsecond line'
    assert rows[0].response == " spaced text "
    assert rows[1].response is None
    assert rows[2].instruction == "{{Order Number}} ok"


def test_refresh_cascade_empties_referring_tables(spark, scratch_root, small):
    root = tempfile.mkdtemp(prefix="wh-", dir=scratch_root)
    warehouse.run_warehouse(spark, small, root)
    store = warehouse.WarehouseStore(spark, root)
    cats = store.current("categories")
    store.refresh("categories", cats)
    assert store.current("articles").count() > 0
    store.refresh("categories", cats, cascade=True)
    for child in ["category_prompt_map", "articles", "classifications", "agent_category_scores"]:
        assert store.current(child).count() == 0
    assert store.current("inquiries").count() > 0
