"""Every stage of the document pipeline on rows with missing and repeated ids.  All texts and addresses are made up for the test."""

import base64

import pytest

import corpus_pipeline
from reviewlens.llm.byte_pairs import RANKS_FILE

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


#: Words without digits, made up for the test.
LONG = " ".join("".join(chr(97 + i // 26 ** k % 26) for k in range(4)) for i in range(60_000))


def words(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


@pytest.fixture()
def after(spark, frame, scratch_dir):
    """(id, text) of the rows that a stage gives for (id, text) rows."""
    frame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    def run(stage, rows):
        docs = frame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, scratch_dir).collect()), key=str)
    return run


def test_quality_rejects_rows_not_ids(after):
    good = [(7, words("a")), (None, words("b")), (None, words("c"))]
    assert after(corpus_pipeline.passing_quality, [*good, (7, "too short"), (None, "short too")]) == sorted(good, key=str)


def test_near_duplicates_are_rows_not_ids(after):
    rows = [(7, words("a")), (7, words("a")), (7, words("b")), (None, words("c")), (None, words("c"))]
    assert after(corpus_pipeline.without_near_duplicates, rows) == sorted({*rows}, key=str)


def test_masking_takes_each_row_by_itself(after):
    rows = [(7, "write to me@mail.example now"), (7, "or else to you@mail.example"), (7, "no address in here at all"), (None, "a@b.example")]
    assert after(corpus_pipeline.with_masked_private_data, rows) == sorted(
        [(7, "write to [EMAIL] now"), (7, "or else to [EMAIL]"), rows[2], (None, "[EMAIL]")], key=str)


def test_mixing_repeats_rows_by_their_own_rate(frame, after, scratch_dir):
    labelled = [(i, 1, 0) for i in range(100, 130)] + [(i, 0, 0) for i in range(200, 206)] + [(i, 1, 1) for i in range(300, 306)]
    frame(labelled, "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(f"{scratch_dir}/labels.parquet")
    sign = {1: "good fine", 2: "junk spam", 3: "foul vile"}
    rows = [(i, f"{sign[i // 100]} {words(f'n{i}x', 20)}") for i, *_ in labelled]
    shared = [(i, f"good fine {words(f's{i}y{k}x', 20)}") for i in (7, None) for k in range(4)]
    mixed = after(corpus_pipeline.mixed_to_weights, [*rows, *shared, (7, f"junk spam {words('z', 20)}")])
    # Clean text makes up three quarters, so each row comes once or twice.
    assert all(mixed.count(r) in (1, 2) for r in shared)
    assert not [t for _, t in mixed if not t.startswith("good")]


def test_encoding_keeps_every_row(spark, frame, scratch_dir, monkeypatch):
    rows = [(7, words("a")), (7, words("b")), (7, words("b")), (None, words("c")), (None, words("d"))]
    with open(f"{scratch_dir}/{RANKS_FILE}", "wb") as f:
        f.writelines(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256))
    monkeypatch.setenv("TOKENIZER_DIR", scratch_dir)
    docs = frame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    ids = corpus_pipeline.encoded(spark, docs, scratch_dir).collect()
    assert sorted(((r.doc_id, bytes(r.ids[::4]).decode()) for r in ids), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_take_empty_tables_long_texts_and_clashing_names(spark, frame, scratch_dir, name, stage):
    frame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    schema = f"{SCHEMA}, row long, document string, copies int, spans string, added string, kept boolean, n_tokens string"
    rows = [(i, t, None, None, 0, i, "d", 5, "s", None, False, "n") for i, t in enumerate([None, "", LONG, words("a")])]
    docs = frame(rows, schema)
    got = stage(spark, docs, scratch_dir)
    assert set(docs.columns) <= set(got.columns) and stage(spark, docs.limit(0), scratch_dir).count() == 0
    found = {r.doc_id: r for r in got.collect()}
    assert found[2].text == rows[2][1] and found[3].text == rows[3][1]
    assert all((r.row, r.document, r.copies, r.spans, r.added, r.kept, r.n_tokens) == (i, "d", 5, "s", None, False, "n")
               for i, r in found.items())


def test_all_stages_in_a_row(spark, frame, scratch_dir, monkeypatch):
    with open(f"{scratch_dir}/{RANKS_FILE}", "wb") as f:
        f.writelines(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256))
    monkeypatch.setenv("TOKENIZER_DIR", scratch_dir)
    frame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    rows = [(1, words("a")), (2, words("a")), (3, "short"), (None, words("b") + " me@mail.example"), (5, None), (6, LONG)]
    frame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    got = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted(bytes(r.ids[::4]).decode() for r in got) == sorted([words("a"), words("b") + " [EMAIL]", LONG])
    assert {r.doc_id for r in got} in ({1, None, 6}, {2, None, 6})
