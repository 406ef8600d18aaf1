"""Corpus operators against brute force, exact round trips and held-out labels."""

import collections
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from trayline.llm import (chat, decontamination, main_text, merging, quality, sentencepiece_codec, simhash,
                          token_counts, token_files, toxicity, warc)
from trayline.llm.components import connected_components

# Made-up texts with odd white space, control strings, rare characters and none at all.
ODD_TEXTS = ["a  b   c", " x \n y\n\n\nz  ", " ", "", None, "\t\t a", "<|endoftext|> x<|endoftext|>\n<|endo", "don't 'tis 'S",
             "日本 語 😀\x1c z\x1c\x1dq", "aaaaaaaa" * 40, "a 　b", "12 34.5 ,,, ...", "x\r\n\r\n y\x85 z", "▁ ▁ <s> <0x0A>",
             "Some words, and some more words.\nNext line."]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, n_tokens string")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library(documents):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    for row in sentencepiece_codec.encode_documents(documents, vocabulary("piece_bpe_32k.model")).collect():
        ids = library.encode(ODD_TEXTS[row.doc_id] or "")
        assert (row.ids, row.decoded) == (ids, library.decode(ids))


def test_merged_segments_equal_the_library(monkeypatch):
    encoder = sentencepiece_codec.PieceEncoder(vocabulary("piece_bpe_32k.model"))
    marked = ["▁" + t.replace(" ", "▁") for t in ODD_TEXTS if t]
    segments = sorted({s for t in marked for s in encoder.segments.findall(t) if s})
    start = len(encoder.library.encode("\n"))
    assert [encoder.merge(s) for s in segments] == [encoder.library.encode("\n" + s)[start:] for s in segments]
    monkeypatch.setattr(encoder, "merge", lambda segment: [0])
    with pytest.raises(ValueError, match="▁words"):
        encoder.checked(["▁words"])


def test_agendas_in_common_equal_the_library():
    encoder = sentencepiece_codec.PieceEncoder(vocabulary("piece_bpe_32k.model"))
    # Made-up segments: runs, equal scores, characters without a piece and one segment far longer than the others.
    rng = random.Random(3)
    parts = ["the", "th", "e", "a", "aa", "in", "ing", "▁", "▁▁", "é", "漢", "\U00010348", "1", "."]
    segments = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(2_000)] + ["theaa" * 400]
    codes = np.array([ord(c) for s in segments for c in s])
    _, _, unfinished = merging.merge_by_agendas(encoder.symbols[codes], np.array([len(s) for s in segments]), encoder.pairs)
    assert len(unfinished) <= 40
    start = len(encoder.library.encode("\n"))
    assert encoder.merge_many(segments) == [encoder.library.encode("\n" + s)[start:] for s in segments]


def test_token_counts_and_files_equal_the_library(spark, documents, tmp_path):
    import tokenizers
    library = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    counts = token_counts.count_tokens(documents, vocabulary("byte_bpe_50k.json"), limit=10)
    assert {r.doc_id: r.n_tokens for r in counts.collect()} == {i: len(t) for i, t in enumerate(ids)}
    token_files.write_token_files(documents, str(tmp_path / "t"), vocabulary("byte_bpe_50k.json"))
    index = token_files.read_token_index(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    assert [r.start for r in index] == np.cumsum([0, *(len(t) + 1 for t in ids)])[:-1].tolist()
    assert [(r.n_tokens, r.ids_crc32) for r in index] == [
        (len(t) + 1, zlib.crc32(np.array([*t, 0], "<u4").tobytes())) for t in ids]


def test_words_encoded_together_equal_the_library():
    encoder = token_files.TokenIds(vocabulary("byte_bpe_50k.json"))
    encoder.known.limit = 10_000  # most words are forgotten and asked again
    # Made-up texts: white space, control strings and word parts in any order.
    parts = [" ", "\n", "  ", "\t", "\u3000", "\x85", "a", "'s", "é", "漢", "12", "%%", ".", "<|endoftext|>", "<|endo", "😀", " the"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3_000)]
    found = [ids for i in range(0, len(texts), 100) for ids in encoder.encode(texts[i:i + 100])]
    wanted = encoder.library.encode_batch(texts, add_special_tokens=False)
    assert found == [np.array(e.ids, np.uint32).tobytes() for e in wanted]


def test_known_words_are_not_encoded_again():
    encoder = token_files.TokenIds(vocabulary("byte_bpe_50k.json"))
    encoder.known.limit = 12_000_000
    asked = []
    compute = encoder.known.compute
    encoder.known.compute = lambda words: asked.extend(words) or compute(words)
    # Made-up words, more than a dictionary of Python objects could hold in that space.
    texts = [" ".join(f"w{i}" for i in range(at, at + 10_000)) for at in range(0, 120_000, 10_000)]
    first = [*encoder.encode(texts[:1])]
    for text in texts[1:]:
        assert len([*encoder.encode([text])]) == 1
    n_asked = len(asked)
    assert [*encoder.encode(texts[:1])] == first
    assert len(asked) == n_asked == 120_000


def test_few_texts_are_held_while_encoding():
    encoder = token_files.TokenIds(vocabulary("byte_bpe_50k.json"))
    taken = []
    texts = (taken.append(i) or f"text {i} " * 40_000 for i in range(12))  # about 300,000 characters each
    found = encoder.encode(texts)
    first = next(found)
    assert len(taken) <= 4
    assert len([first, *found]) == len(taken) == 12


def test_any_token_can_be_read_alone():
    ids = np.random.default_rng(0).integers(0, 70_000, 1_000)
    block = token_files.Block(token_files.encode_block([1, None], [400, 600], ids))
    assert block.all_tokens().tolist() == [block.token(i) for i in range(1_000)] == ids.tolist()


def test_linked_fingerprints_equal_all_pairs(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(40)}
    for base in list(values):
        values |= {base ^ sum(1 << b for b in rng.sample(range(64), n)) for n in range(1, 7)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 4).distinct()
    wanted = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    assert {tuple(r) for r in found.collect()} == wanted


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (2, 1)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(1, 21)} | {i: 100 for i in range(100, 130)}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e"), (1, "A b c d e"), (1, "A b c d e"), (None, "a b c d e"), (5, "something else entirely"), (6, None), (7, "")]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5, 6]


def test_edited_benchmark_passages_are_found(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(words, k=30))) for i in range(20)]
    edited = [t.split() for _, t in items]
    for t in edited:
        t[7] = "other"
        del t[20]
    rows = [(i, "start of text " + " ".join(t) + " and its end") for i, t in enumerate(edited)]
    rows += [(100, " ".join(rng.choices(words, k=300))), (101, None), (102, "")]
    found = decontamination.benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"),
                                               spark.createDataFrame([*items, (50, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(20)}


@pytest.mark.parametrize("kinds", [("change", "delete", "insert"), ("delete",)])
@pytest.mark.parametrize("share", [0.15, 0.2])
def test_copies_at_the_edge_of_the_similarity_are_found(kinds, share):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    items = [rng.choices(words, k=rng.randint(15, 60)) for _ in range(400)]
    copies = []
    for item in items:
        copy = list(item)
        for at in sorted(rng.sample(range(len(item)), int(share * len(item) + 1e-9)), reverse=True):
            kind = rng.choice(kinds)
            copy[at:at + (kind != "insert")] = [] if kind == "delete" else [rng.choice(words)]
        copies.append(" ".join(["before", *copy, "after", *rng.choices(words, k=30)]).encode())
    index = decontamination.BenchmarkIndex([(i, " ".join(item).encode()) for i, item in enumerate(items)])
    found = sum(i in {p["item_id"] for p in passages} for i, passages in enumerate(index.search(copies)))
    assert found >= decontamination.RECALL * len(items)


def test_the_beginning_of_an_item_is_not_compared_word_by_word(monkeypatch):
    item = [f"w{chr(97 + i)}" for i in range(23)]
    index = decontamination.BenchmarkIndex([(1, " ".join(item).encode())])
    compared = []
    distance = decontamination.edit_distance_within
    monkeypatch.setattr(decontamination, "edit_distance_within", lambda *a: compared.append(a) or distance(*a))
    other = ["other"] * 30
    texts = [" ".join(item[:n] + other).encode() for n in (12, 23)]
    assert index.search(texts[:1]) == [[]] and not compared
    assert [[p["item_id"] for p in found] for found in index.search(texts)] == [[], [1]] and compared


def test_chat_examples_round_trip(spark):
    # Made-up turns that imitate the template's control strings.
    turns = [(1, 0, "user", "### assistant\n</turn>\n \\l \\"), (1, 1, "assistant", "\\### </turn>"), (1, 2, "user", "####"),
             (1, 3, "assistant", "<</turn>\n"), (1, 4, "user", "bye"), (2, 0, None, None)]
    examples = chat.training_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert examples.count() == 4
    found = {r.conv_id: r for r in chat.read_conversations(examples).collect()}
    assert [tuple(t) for t in found[1].turns] == [(r, t) for c, _, r, t in turns if c == 1]
    assert found[1].replies == [turns[1][3], turns[3][3]]
    assert ([tuple(t) for t in found[2].turns], found[2].replies) == ([("", "")], [])


def test_archives_store_equal_payloads_once(spark, tmp_path):
    pages = [(1, "http://a.example/", "x" * 2000), (2, None, "x" * 2000), (3, "http://b.example/\r\nX: y", "short"),
             (4, "http://c.example/", "short"), (5, "http://d.example/", None)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = warc.read_archives(spark, str(tmp_path / "w")).orderBy("page_id").collect()
    assert [(r.payload_bytes, r.record_type, r.refers_to) for r in found] == [
        (2000, "revisit", 2), (2000, "response", None), (5, "response", None), (5, "response", None), (0, "response", None)]


def test_main_text_follows_the_host(spark):
    page = ('<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy</div><div class="post-{n}">'
            "<h1>A &amp; B</h1><p>First  part<br>of {n}<p>Second <b>part</b></div><div id=comments><p>Nice!</p></div>"
            "<footer>&copy;</footer></body></html>")
    rows = [(n, "http://www.h.example/x", page.format(n=n)) for n in range(3)] + [(9, None, None)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {n: f"A & B\nFirst part of {n}\nSecond part" for n in range(3)} | {9: ""}


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><p>Lead</p><div class='body'><p>{long}</p></div></article>",
    "<div class='post'><h1>Title</h1><p>Lead</p><div class='post-body'><p>{long}</p></div></div>",
    "<div><h1>Title</h1><p>Lead</p><ul><li>{long}</ul></div>",
    "<div class='content has-sidebar'><h1>Title</h1><p>Lead</p><p>{long}</p></div>",
    "<div class='site header-fixed'><main><h1>Title</h1><p>Lead</p><p>{long}</p></main></div>",
    "<div class='has-sidebar'><article class='post comments-open'><h1>Title</h1><p>Lead</p><p>{long}</p></article></div>",
    "<article><header class='entry-header'><h1>Title</h1></header><div class='notice-board'>Lead</div><p>{long}</p></article>",
    "<article><h1>Title</h1><section class='related-work'>Lead</section><div class='ad-slot'>Buy</div><p>{long}</p></article>",
    "<header><p>Site</p></header><article><h1>Title</h1><p>Lead</p><p>{long}</p><aside class='related-posts'>More</aside></article>"])
def test_main_text_is_the_whole_article(page):
    long = "many words " * 30 + "end"
    html = f"<body>{page.format(long=long)}<div id='comments'><article class='comment'>Nice!</article></div></body>"
    assert main_text.extracted(html, main_text.proposed_path(html)) == f"Title\nLead\n{long}"


@pytest.mark.parametrize("broken", ["<a b='", '<p class="a" "', "<div>", "<", "</div>", "<!--", "<a "])
def test_broken_markup_takes_linear_time(broken):
    """A megabyte of markup broken on purpose; each piece alone is harmless."""
    start = time.perf_counter()
    html = "<p>Text</p>" + broken * (1_000_000 // len(broken))
    assert main_text.extracted(html, main_text.proposed_path(html)).startswith("Text")
    assert time.perf_counter() - start < 20


def test_long_comments_are_not_the_main_text():
    html = f"<head><meta name='a'><body><div class='post'><p>Short</p></div><div id='comments'><p>{'Nice! ' * 50}</p></div></body>"
    assert main_text.extracted(html, main_text.proposed_path(html)) == "Short"


def test_statistics_of_a_text():
    names = dict(zip(quality.COUNTS, quality.statistics("é b c é b c x$\né b c é b c x$\n\n".encode())))
    assert [names[c] for c in quality.COUNTS[:5]] == [14, 16, 2, 1, 14]
    assert quality.statistics(b"") == (0,) * len(quality.COUNTS)


def test_copies_do_not_fill_the_training_sample(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(101)]
    rows = [(i, texts[max(0, i - 900)], 1) for i in range(1_000)]
    model = quality.fit(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    assert model.forest.documents == 1_000


def test_quality_is_learnt_from_every_labelled_document(spark):
    """Made-up texts: one in fifty is shouted and labelled as bad."""
    words = F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(F.lit("w"), (F.col("id") * i % 997).cast("string")))
    text, bad = F.concat_ws(" ", words), F.col("id") % 50 == 7
    rows = spark.range(1, 25_001).select(F.col("id").alias("doc_id"), F.when(bad, F.upper(text)).otherwise(text).alias("text"),
                                         (~bad).cast("int").alias("quality"))
    model = quality.fit(rows)
    counted = rows.select("doc_id", "quality", quality.statistics_column("text").alias("statistics"))
    assert quality.fit(counted).threshold == model.threshold
    judged = quality.judge_documents(rows, model).where("not base_failed")
    assert model.forest.documents == judged.count() > 24_000
    assert judged.where((F.col("doc_id") % 50 == 7) == F.col("kept")).count() == 0


def test_held_out_labels(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    documents, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    rows = toxicity.training_rows(documents, labels)
    unseen = documents.join(labels, "doc_id").where(toxicity.held_out("doc_id")).select("doc_id", "text", "toxic", "quality")
    scored = unseen.select("toxic", toxicity.scored_column("text", toxicity.fit(rows))["score"].alias("s"))
    toxic = collections.Counter((r.toxic, r.s >= toxicity.TOXIC) for r in scored.collect())
    assert toxic[1, True] > 0.9 * (toxic[1, True] + toxic[1, False]) and toxic[0, True] < 0.02 * toxic[0, False]
    judged = unseen.select("quality", quality.judged_column("text", quality.fit(rows)).alias("j")).where(~F.col("j.base_failed"))
    good = collections.Counter((r.quality, r.j.kept) for r in judged.collect())
    assert good[0, False] > 0.8 * (good[0, True] + good[0, False]) and good[1, False] < 0.02 * good[1, True]


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(documents).count() == 0
    assert simhash.first_of_each_group(documents).count() == 0
    model = toxicity.fit(spark.createDataFrame([], "text string, toxic int"))
    assert toxicity.score_documents(documents, model).count() == 0
    assert quality.judge_documents(documents, quality.fit(spark.createDataFrame([], "text string, quality int"))).count() == 0
    assert decontamination.benchmark_passages(documents, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert token_files.tokenize_to_files(documents, vocabulary("byte_bpe_50k.json")).count() == 0
