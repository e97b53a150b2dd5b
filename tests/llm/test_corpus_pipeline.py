"""The whole preparation of a small corpus made up for the test."""

from __future__ import annotations

import corpus_pipeline
from conftest import prose
from solvestats.session import cut_lineage


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    base, passage = prose(21, 200), prose(22, 70)
    edited = base.split(" ")
    edited[100] = "other"
    # The password is made up.
    texts = {
        1: base, 2: base, 3: " ".join(edited), 4: prose(23, 120) + " " + passage, 5: passage + " " + prose(24, 120),
        6: "buy it now " * 60, 7: prose(25, 120) + ' password = "made0up1secret2" ' + prose(26, 20), 8: prose(27, 90), 9: None,
    }
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts.items()], "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(8, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))

    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = cut_lineage(stage(spark, left, str(tmp_path)), "stage")
        assert left.columns == docs.columns
    kept = {r.doc_id: r.text for r in left.collect()}
    assert len(kept.keys() & {1, 2, 3}) == 1 and kept.keys() - {1, 2, 3} == {4, 5, 7, 8}
    assert kept[4] == texts[4] and kept[8] == texts[8]
    assert passage not in kept[5] and kept[5].endswith(prose(24, 120))
    assert "made0up1secret2" not in kept[7] and kept[7].startswith(prose(25, 120)) and kept[7].endswith(prose(26, 20))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == kept.keys()
    filled: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024
