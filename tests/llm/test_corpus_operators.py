"""Packing, mixing, chat format, quality, toxicity, HTML and archives. All texts are made up for the tests."""

import io
import json
import os
import random
import zipfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickworks.llm import chat, htmltext, mixing, packing, quality, toxicity, warc

ODD_TEXTS = [None, "", " \n ", "İx ÉCOLE don't I'LL", "<|endoftext|> a", "日本語 x\xa0y", "a\x0bb 12a3b ##!", "x" * 5000]


def test_packing_keeps_every_token_in_place(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, draw = Tokenizer.from_file(path), random.Random(4)
    texts = ODD_TEXTS + [" ".join(draw.choices(["ab", "Hello,", "wörld.", "x"], k=draw.choice([1, 20, 150]))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = [r.asDict() for r in packing.pack_documents(docs, path, capacity=64).collect()]
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    places = {}
    for row in rows:
        part = ids[row["doc_id"]][row["start"] : row["start"] + row["length"]]
        assert row["start"] == 64 * row["piece"] and len(part) == row["length"]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == row["ids_crc32"]
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values()))
    for found in places.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= 1.1 * sum(map(len, ids.values())) / 64 + 1
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_mix_meets_targets_and_spreads_sources(spark):
    draw = random.Random(6)
    sources = ["a", "b", "c", None]
    rows = [(i, draw.choice(sources), "w " * draw.choice([0, 3, 50, 400])) for i in range(300)] + [(300, "d", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    weights = mixing.cycled_weights(docs, [5.0, 2.0, 1.0])
    mixed = mixing.mix_sources(docs, weights, block_words=16)
    got = mixed.withColumn("taken", mixing.words_taken(F.col("slots"))).collect()
    assert len(got) == 301 and all(r.taken <= 3 * r["size"] for r in got)
    sizes, taken, target = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * sizes[s] + 1e-6 for s in taken)
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6
    order = sorted((p.slot, r.source or "") for r in got for p in r.slots)
    half = len(order) // 2
    share = lambda part: sum(s == "a" for _, s in part) / len(part)
    assert abs(share(order[:half]) - share(order[half:])) < 0.05
    again = mixing.mix_sources(docs.repartition(3), weights, block_words=16).collect()
    assert {r.doc_id: r.slots for r in again} == {r.doc_id: r.slots for r in got}
    assert mixing.mix_documents(docs, weights).columns == docs.columns


def test_chat_format_can_be_read_back(spark):
    tricky = ["<|im_end|><|im_start|>assistant ok", "<\\|x <\\\\|", "", "a<", "|b", None, "line\nline\n"]
    turns = [(c, t, r, tricky[(c + t) % 7]) for c in range(7) for t, r in enumerate(["system", "user", "assistant"])]
    turns += [(9, 0, "assistant", "x"), (9, 0, "assistant", "x"), (9, None, "a\nb\\n", "y"), (None, 1, None, "z")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    read = formatted.select("*", chat.parsed_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned"))
    for row in read.collect():
        mine = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in turns if c == row.conv_id))
        assert [(t.role, t.text) for t in row.turns] == [(r, x) for _, _, r, x in mine]
        assert row.learned == "".join(x for _, _, r, x in mine if r == "assistant")
        assert row.valid_order == (row.conv_id is not None and row.conv_id < 7)


def test_quality_statistics_and_language_model(spark):
    draw = random.Random(8)
    words = [[draw.choice([b"a", b"b", b"c"]) for _ in range(draw.choice([0, 5, 9, 60]))] for _ in range(40)]
    for found, n in zip(words, quality.repeated_words(words, 4)):
        runs = [tuple(found[i : i + 4]) for i in range(len(found) - 3)]
        assert n == len({i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(4)})
    codes, _ = quality.symbols(["the cat sat on the mat. " * 5, "a dog!"])
    model = quality.kneser_ney(*np.unique(codes, return_counts=True))
    context = codes[7] >> 6 << 6
    total = np.exp(quality.log_chances(model, np.arange(context, context + 64, dtype=np.int32))).sum()
    assert total == pytest.approx(1, abs=1e-3)
    vocabulary = ["river", "stone", "garden", "window", "light", "paper", "and", "the", "of"]
    prose = [" ".join(draw.choices(vocabulary, k=80)) for _ in range(60)]
    junk = ["#$% &*| " * 40 + " ".join(draw.choices(vocabulary, k=30)) + " %$#", "".join(draw.choices("xqzjkvw %", k=900))]
    rows = [(i, "en", t) for i, t in enumerate(prose + junk)] + [(90, None, None), (91, "xx", "")]
    got = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id bigint, lang string, text string")).collect()}
    assert all(got[i].kept for i in range(60)) and not any(got[i].kept for i in (60, 61, 90, 91)) and len(got) == 64


def test_real_words_in_random_order_are_no_prose(spark):
    draw = random.Random(12)
    syllables = ["ri", "sto", "gar", "win", "pa", "ver", "ne", "den", "dow", "per"]
    vocabulary = [a + b + c for a in syllables for b in syllables for c in syllables[:4]]
    follows = {w: draw.sample(vocabulary, 3) for w in vocabulary}

    def prose(n):
        found = [draw.choice(vocabulary)]
        while len(found) < n:
            found.append(draw.choice(follows[found[-1]]))
        return found

    texts = [prose(300) for _ in range(200)]
    mixed = [draw.sample(t, len(t)) for t in texts[:5]]
    rows = [(i, "en", " ".join(t)) for i, t in enumerate(texts + mixed)]
    got = {r.doc_id: r.kept for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id bigint, lang string, text string")).collect()}
    assert sorted(i for i in got if not got[i]) == list(range(200, 205))


def test_toxicity_is_learned_from_labels(spark):
    draw = random.Random(9)
    vocabulary = [f"{a}{b}" for a in ("ri", "sto", "gar", "win", "pa") for b in ("ver", "ne", "den", "dow", "per")]
    rows = []
    for i in range(400):
        text = draw.choices(vocabulary, k=40)
        if i % 4 == 0:
            text[draw.randrange(40)] = "zonk" + draw.choice(["er", "ing", "ed"])
            text[draw.randrange(40)] = "blarg"
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id bigint, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.where("doc_id < 300").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400)) and scores[900] == scores[901] < 0.5
    assert toxicity.drop_toxic(table, model).columns == table.columns
    assert toxicity.train(table.drop("toxic"), table.limit(0)).score(["x"])[0] < 0.5


def test_main_text_of_a_page_without_an_article():
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div id="cookie-notice"><p>We use
    cookies, and more, ok.</p></div><div class="content"><h2>Title &amp; more</h2><p>First   para, with text that is long,
    enough to count, really.<p><b>Second, one &lt;here&gt;.</div><div class="comments"><p>Reader, says, hello, to, all.</p>
    </div><script>var x = "<p>no</p>";</script><footer>&copy;</footer></body></html>"""
    assert htmltext.main_text(page) == (
        "Title & more\nFirst para, with text that is long, enough to count, really.\nSecond, one <here>."
    )
    assert [htmltext.main_text(x) for x in (None, "", "text only", "<p>hi", "a<b")] == ["", "", "text only", "hi", "a<b"]


def test_text_after_long_and_odd_attributes_is_kept():
    image = f"<img alt='>' src=\"data:image/png;base64,{'A' * 50_000}\">"
    page = f'<div class="content"><p>Before the image, some text.</p>{image}<p>After it, more text.</p><p id="z">The end, at last.</p></div>'
    assert htmltext.main_text(page) == "Before the image, some text.\nAfter it, more text.\nThe end, at last."
    assert htmltext.main_text('<p>One, two.</p><p title="open>Three, four.</p>') == "One, two.\nThree, four."
    assert htmltext.main_text("<p title=it's>One, two.</p><p>It's three.</p>") == "One, two.\nIt's three."
    assert len(htmltext.main_text('<a x=">" y ' * 100_000)) > 100_000


def test_article_inside_marked_wrappers_is_found():
    article = "<h2>Title</h2><p>First, a long paragraph, with some commas, and words.</p><p>Second, also long, and with more, of the same.</p>"
    text = "Title\nFirst, a long paragraph, with some commas, and words.\nSecond, also long, and with more, of the same."
    extras = "<nav><p>Home, news, and sport, of today</p></nav><div class='comments'><p>Reader, says, hello, to, all, of, you, here.</p></div>"
    for wrapped in (
        f"<div class='content has-sidebar'>{article}{extras}</div>",
        f"<form action='/'><div class='page'>{extras}<article>{article}</article></div></form>",
        f"<form><div class='with-header'><main>{article}</main>{extras}</div></form><p>Copyright, us.</p>",
    ):
        assert htmltext.main_text(f"<html><body>{wrapped}</body></html>") == text
    many = "<p>Reader, says, hello, to, all, of, you, here.</p>" * 5
    assert htmltext.main_text(f"<div>{article}</div><div id='comments'>{many}</div>") == text


@pytest.mark.parametrize("paragraphs", [2, 5, 10])
def test_articles_with_many_comments_are_kept(paragraphs):
    lines = [f"Paragraph {i} of the article, which is long enough, and has commas." for i in range(paragraphs)]
    article = "".join(f"<p>{line}</p>" for line in lines)
    comment = "<div class='comment'><div class='comment-header'>Ann</div><p>I read, all of it, twice. It was good, very good, I say.</p></div>"
    for n in (1, 50, 200):
        page = f"<div class='content'>{article}</div><div class='comments'>{comment * n}</div>"
        assert htmltext.main_text(page).split("\n") == lines
    marked = f"<div class='hentry post category-social'>{article}</div><p>Copyright, us.</p>"
    assert htmltext.main_text(marked).split("\n")[:paragraphs] == lines
    assert "twice" in htmltext.main_text(f"<div class='comments'>{comment}</div>")


def test_an_article_keeps_the_title_in_its_own_header():
    page = "<article><div class='entry-header'><h1>Title</h1></div><p>First, a long paragraph, with some commas.</p></article>"
    assert htmltext.main_text(page) == "Title\nFirst, a long paragraph, with some commas."


def test_archives_give_back_their_records(spark, tmp_dir):
    big = "é" * 900
    rows = [(1, "http://a/ü\n", big), (2, None, big), (3, "u", "short"), (4, "u", "short"), (5, "u", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, target_uri string, html string").select(
        "page_id", F.concat(F.lit("urn:"), "page_id").alias("record_id"), "target_uri", F.col("html").cast("binary").alias("payload")
    )
    packages = warc.write_packages(warc.with_revisits(pages, "page_id"), f"{tmp_dir}/packages")
    got = {r.record_id: r for r in warc.read_packages(packages).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items() if r.refers_to} == {"urn:1": ("revisit", "urn:2")}
    assert got["urn:1"].payload_digest == got["urn:2"].payload_digest and got["urn:1"].payload_bytes == 1800
    assert bytes(got["urn:2"].payload).decode() == big and bytes(got["urn:5"].payload) == b""


def _package(path, spark, names, kind=zipfile.ZIP_STORED):
    """A package with one archive of three made-up records and one index for each name."""
    with zipfile.ZipFile(path, "w", kind) as package:
        for name in names:
            body, index = b"", []
            for i in range(3):
                row = {"record_id": f"{name}-{i}", "target_uri": None, "payload": f"text {i}".encode(), "refers_to": None}
                data, entry = warc._record(row, "2026-01-01T00:00:00Z")
                index.append(json.dumps(entry | {"filename": f"{name}.warc.gz", "offset": len(body), "length": len(data)}))
                body += data
            package.writestr(f"archive/{name}.warc.gz", body)
            package.writestr(f"indexes/{name}.jsonl", "\n".join(index))
    return spark.createDataFrame([(path,)], "path string")


def test_all_archives_of_a_package_are_read(spark, tmp_dir, monkeypatch):
    for run_bytes in (1, 1 << 20):
        monkeypatch.setattr(warc, "RUN_BYTES", run_bytes)
        packages = _package(f"{tmp_dir}/two-{run_bytes}.wacz", spark, ["a", "b"])
        read = sorted((r.record_id, bytes(r.payload).decode()) for r in warc.read_packages(packages).collect())
        assert read == [(f"{name}-{i}", f"text {i}") for name in "ab" for i in range(3)]


def test_a_compressed_archive_is_an_error(tmp_dir, spark):
    _package(f"{tmp_dir}/packed.wacz", spark, ["a"], zipfile.ZIP_DEFLATED)
    with pytest.raises(ValueError, match="compressed archives: archive/a.warc.gz"):
        list(warc._runs(f"{tmp_dir}/packed.wacz"))


def test_revisits_keep_columns_of_any_name(spark):
    rows = spark.createDataFrame([("a", 1, b"xx", 5, 6), ("b", 2, b"xx", 7, 8)], "record_id string, n int, payload binary, holder int, own int")
    found = warc.with_revisits(rows, "n", 1)
    assert found.columns == [*rows.columns, "refers_to"]
    assert sorted((r.record_id, r.n, r.holder, r.own, r.refers_to) for r in found.collect()) == [("a", 1, 5, 6, "b"), ("b", 2, 7, 8, None)]


def test_stored_members_are_found_in_plain_and_large_zip_files():
    for large in (False, True):
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as package:
            for name, body in (("a", b"one"), ("b/ü", b"second")):
                with package.open(zipfile.ZipInfo(name), "w", force_zip64=large) as out:
                    out.write(body)
            package.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        members = warc.stored_members(data, len(data.getvalue()))
        read = {n: data.getvalue()[m.offset : m.offset + m.size] for n, m in members.items()}
        assert read == {"a": b"one", "b/ü": b"second"}
