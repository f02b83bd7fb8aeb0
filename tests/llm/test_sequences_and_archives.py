import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import SCHEMA, frame, odd_texts
from wxetl.llm import mixing, packing, tokens, warc


def test_targets_fill_up_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 900)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 4500 words by 3, 1, 2, 3: a stops at 200; then the null source at 1800 of 2150.
    assert got == pytest.approx({"a": 200.0, "b": 2500 / 3, "c": 5000 / 3, None: 1800.0})


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 50 + 1), "de", "hot" if i % 3 else f"s{i % 5}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = mixing.mix(docs).collect()
    assert got and sorted(got) == sorted(mixing.mix(docs.repartition(7)).collect())
    taken, target = defaultdict(int), {}
    for r in got:
        assert r.taken == r.copies * r.size <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= max(100, 0.02 * target[s]) for s in target)
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in got)


def test_packed_sequences_give_back_every_document(spark):
    texts = odd_texts() + [(900, "don't <|endoftext|> it's, x–,y 12.5")]
    got = packing.pack(frame(spark, texts).repartition(3), room=256, with_ids=True).collect()
    tokenizer = tokens.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).tokenizer
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
    for i, t in texts:
        ids = [x for _, part, _ in sorted(pieces[i]) for x in part]
        assert ids == tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        assert {n for _, _, n in pieces[i]} == {len(ids)}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0


def test_copies_of_a_document_lie_in_different_sequences(spark):
    rows = [(i // 2, " ".join(f"w{i // 2 * 7 + k}" for k in range(i // 2 % 40 + 3))) for i in range(1200)]
    got = packing.pack(frame(spark, rows).coalesce(1), room=256).collect()
    held = [(r.sequence_id, r.doc_id, r.start) for r in got]
    assert len(held) - len(set(held)) <= 1


def test_derivatives_refer_to_their_response(spark, scratch):
    # Made-up pages.
    page = (
        '<html lang="de"><head><title>A &amp; B</title><script>var t="</p>";</script></head>'
        "<body><p>One <b>two</b></p><!-- no --><div title='a>b'>three&nbsp;&eacute;</div><a href='/x'>go</a></body></html>"
    )
    pages = spark.createDataFrame([(1, "http://a.example/", page), (2, None, None), (3, "http://[", "<a href='http://[x'>")], "page_id long, url string, html string")
    records = warc.derivatives(warc.page_responses(pages))
    rows = records.collect()
    assert len(rows) == 6 and len({r.refers_to for r in rows}) == 3
    text = next(bytes(r.block).decode() for r in rows if r.warc_type == "conversion" and r.target_uri == "http://a.example/")
    assert text == "One two\nthree é\ngo"
    about = next(bytes(r.block).decode() for r in rows if r.warc_type == "metadata" and r.target_uri == "http://a.example/")
    for line in ("title: A & B", "language: de", "outlink: http://a.example/x", "httpHeader: HTTP/1.1 200 OK"):
        assert line + "\r\n" in about
    assert sum(r.records for r in warc.write_warc(records, scratch, file_bytes=500).collect()) == 6
    back = {r.headers["WARC-Record-ID"]: r for r in warc.read_warc(spark, scratch).collect()}
    for r in rows:
        other = back[r.record_id]
        assert bytes(other.block) == bytes(r.block)
        assert other.headers["WARC-Refers-To"] == r.refers_to
        assert other.headers["WARC-Block-Digest"] == warc.digest(bytes(r.block))


def test_pipeline_stages_take_effect_on_odd_and_empty_tables(spark, scratch):
    docs = frame(spark, odd_texts(), lang="aa", source="s")
    for table in (docs, spark.createDataFrame([], SCHEMA)):
        rows = table
        for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
            before = rows
            stage(spark, rows, scratch).write.mode("error").parquet(f"{scratch}/{table is docs}-{n}")
            rows = spark.read.parquet(f"{scratch}/{table is docs}-{n}")
            if name != "packing":
                assert rows.columns == before.columns
            if name != "packing" and name != "source mixing":
                assert rows.count() <= before.count()
        assert (rows.count() > 0) == (table is docs)
