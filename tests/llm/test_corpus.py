"""Corpus operators against brute force on small made-up documents.

The texts are made up for the tests, odd ones included: null and blank texts,
repeated words and rows, one very long text, and columns with clashing names.
"""

import hashlib
import os
import random
import re
import textwrap
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from arrearscope.llm import suffixes
from arrearscope.llm.components import connected
from arrearscope.llm.exact import mark_copies
from arrearscope.llm.licences import RULES, find_licences
from arrearscope.llm.mixing import mix_sources, take_mix
from arrearscope.llm.outliers import reject_outliers, text_statistics
from arrearscope.llm.overlaps import CUT, share_rare, signatures
from arrearscope.llm.packing import TextEncoder, pack_documents, pack_lengths
from arrearscope.llm.pages import extract_text, page_lines, shared_lines
from arrearscope.llm.passages import remove_passages
from arrearscope.llm.similar import group_similar
from arrearscope.llm.substrings import CELLS, remove_substrings, sketch_cells
from arrearscope.llm.token_counts import count_tokens

SPACE = re.compile(r"[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size int, kept string"


def split(text):
    return [w for w in SPACE.split(text or "") if w]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    words = ["".join(pick.choices("aeinrst", k=pick.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(pick.choices(words, k=pick.randint(15, 120))) for _ in range(60)]
    for i in range(20):
        base = split(texts[i])
        base[pick.randrange(len(base))] = "Édit"
        texts += [" ".join(base), texts[i].replace(" ", "\n", 3), texts[i][40:] + " " + texts[i + 20][:90]]
    texts += [None, "", " \t\n", "word", "word", "a\x0bb\x85c", " ".join(pick.choices(words, k=9000)), "same " * 3000]
    order = list(range(len(texts)))
    pick.shuffle(order)
    return [(i * 3, texts[k], pick.choice(["en", None]), pick.choice(["a", "b", "é", None]), 1, "x")
            for i, k in enumerate(order)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def repeated(units, size, first, doc):
    gone = bytearray(len(units))
    for k in range(len(units) - size + 1):
        if first.setdefault(tuple(units[k:k + size]), doc) < doc:
            gone[k:k + size] = b"\1" * size
    return gone


def test_passages_and_substrings(docs, rows):
    seen_words, seen_bytes, words, raw = {}, {}, {}, {}
    for doc, text, *_ in rows:
        own, data = split(text), (text or "").encode()
        gone = repeated(own, 13, seen_words, doc)
        words[doc] = len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g)
        gone = repeated(data, 50, seen_bytes, doc)
        raw[doc] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                    bytes(b for b, g in zip(data, gone) if not g))
    assert by_id(remove_passages(docs), "n_words", "n_removed", "kept_text") == words
    assert by_id(remove_substrings(docs), "n_bytes", "n_removed", "n_spans", "kept_bytes") == raw


def test_passages_of_documents_that_share_an_id(spark):
    shared = " ".join(f"shared{i}" for i in range(20))
    other = " ".join(f"other{i}" for i in range(60))
    for doc in (None, 7):
        docs = spark.createDataFrame([(1, shared), (doc, f"{other} {shared}"), (doc, "short"), (doc, other)],
                                     "doc_id long, text string")
        assert sorted(r.kept_text for r in remove_passages(docs).collect()) == sorted([shared, other, "short", other])
        kept = sorted(bytes(r.kept_bytes).decode().strip() for r in remove_substrings(docs).collect())
        assert kept == sorted([shared, other, "short", other])


def test_small_tables_have_small_sketches():
    """Every worker holds the sketch, so a small table must not take the memory of a large one."""
    assert 1 << sketch_cells(50_000_000) <= 1 << 27
    assert [sketch_cells(n) for n in (0, 10**9, 10**12)] == [23, CELLS, CELLS]


def test_suffix_order_with_and_without_disk(monkeypatch):
    pick = np.random.default_rng(3)
    for held in (suffixes.HELD, 20):
        monkeypatch.setattr(suffixes, "HELD", held)
        for _ in range(60):
            text = np.r_[pick.integers(0, pick.integers(2, 5), pick.integers(1, 150)), 0].astype(np.uint16)
            found = suffixes.suffix_order(text, suffixes.packed_symbols(text), 400)
            assert found.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[SPACE.sub("", text or "")].append((-len(text or ""), doc))
    expected = {doc: (min(g)[1], len(g), doc == min(g)[1], hashlib.sha256(body.encode()).hexdigest())
                for body, g in groups.items() for _, doc in g}
    assert by_id(mark_copies(docs), "keep_id", "group_size", "kept", "text_sha256") == expected
    assert mark_copies(docs.unionAll(docs)).where("kept").count() == len(groups)


def test_similar_documents(docs, rows):
    sets = {}
    for doc, text, *_ in rows:
        own = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    root = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    found = by_id(group_similar(docs), "n_shingles", "component_id")
    assert found == {doc: (len(s), root[doc]) for doc, s in sets.items()}
    assert len(set(root.values())) < len(root)


@pytest.mark.parametrize("spare, chance", [(0, 60), (1, 6)])
def test_only_similar_sets_share_a_signature(spare, chance):
    """Sets at the limit of similarity always do; those that share some n-grams, common ones included, do not."""
    pick = np.random.default_rng(3)
    often = pick.integers(0, 1 << 64, 400, np.uint64)
    common = [np.sort(often[:n] >> np.uint64(CUT)) for n in (400, 100)]
    for size in [*range(1, 40), 100, 700, 3000] * 5:
        for usual in (0, size // 10, size // 2, size):
            own = np.r_[pick.permutation(often)[:usual], pick.integers(0, 1 << 64, max(0, size - usual), np.uint64)]
            own = pick.permutation(own)
            same = -(-75 * len(own) // 100)
            replaced = int(pick.integers(0, (len(own) - same) // 2 + 1))
            while 100 * (len(own) - replaced) < 75 * (len(own) + replaced):
                replaced -= 1
            near = np.r_[own[replaced:], pick.integers(0, 1 << 64, replaced, np.uint64)]
            for other in (own[:same], near):
                assert np.intersect1d(*(signatures(x, 75, common, spare) for x in (own, other))).size

    texts = [np.r_[often[:20], pick.integers(0, 1 << 64, 600, np.uint64)] for _ in range(60)]
    for a, b in zip(texts, texts[1:]):
        b[20:26] = a[30:36]
    found = [signatures(t, 75, common, spare) for t in texts]
    met = sum(np.intersect1d(a, b).size > 0 for i, a in enumerate(found) for b in found[:i])
    assert met <= chance


def test_a_common_passage_makes_no_group(spark):
    """Pairs at the limit of similarity are found, and not chained together by what all of them share."""
    pick = np.random.default_rng(8)
    passage, usual = pick.integers(0, 1 << 64, 20, np.uint64), pick.integers(0, 1 << 64, 200, np.uint64)
    sets = []
    for size in [*range(1, 12), *range(12, 300, 3)]:
        own = pick.integers(0, 1 << 64, size, np.uint64)
        if size > 30:
            own = np.r_[own, passage, pick.permutation(usual)[:size // 10]]
        own = pick.permutation(own)
        replaced = len(own) // 7
        near = np.r_[own[replaced:], pick.integers(0, 1 << 64, replaced, np.uint64)]
        assert 100 * (len(own) - replaced) >= 75 * (len(own) + replaced)
        sets += [own, near if size % 2 else own[:-(-75 * len(own) // 100)]]
    classes = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(sets)], "rep long, body binary")
    root = {r.node: r.root for r in connected(share_rare(classes.repartition(3), 75, 4)).collect()}
    for i in range(0, len(sets), 2):
        if not np.array_equal(np.sort(sets[i]), np.sort(sets[i + 1])):
            assert root[i] == root[i + 1] == i


def test_texts_stay_in_place(spark):
    """Dropped rows are sent to the texts, however low the size is up to which Spark does that by itself."""
    docs = spark.createDataFrame([(i, f"{i} " + "rain falls on quiet hills " * 9, "en", "a", 1, "x") for i in range(9)],
                                 SCHEMA)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for stage in (corpus_pipeline.quality, corpus_pipeline.exact_copies, corpus_pipeline.near_copies):
            plan = stage(spark, docs, "")._jdf.queryExecution().sparkPlan().toString()
            assert "BroadcastHashJoin [_number" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_text_statistics_and_outliers(spark, docs, rows):
    found = by_id(text_statistics(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for doc, text, *_ in rows:
        own = split(text)
        windows = defaultdict(list)
        for k in range(len(own) - 7):
            windows[tuple(own[k:k + 8])].append(k)
        covered = {i for at in windows.values() if len(at) > 1 for k in at for i in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if split(x)]
        assert found[doc] == (len(own), sum(map(len, own)), 0, len(lines) - len(set(lines)), len(covered))
    pick = random.Random(1)
    clean = [(i, " ".join(pick.choices(["rain", "falls", "on", "quiet", "hills", "today", "again", "we", "wait"], k=80)),
              "en", "a", 1, "x") for i in range(300)]
    junk = [(1000 + i, " ".join(f"{w}$$$" for w in clean[i][1].split()), "en", "a", 1, "x") for i in range(20)]
    judged = by_id(reject_outliers(spark.createDataFrame(clean + junk, SCHEMA)), "kept")
    assert {doc for doc, (kept,) in judged.items() if not kept} == {doc for doc, *_ in junk}


def test_mix_meets_targets(spark):
    pick = random.Random(2)
    docs = spark.createDataFrame(
        [(i, "w " * pick.randint(1, 9), None, source, 1, "x")
         for i, source in enumerate(["a"] * 3000 + ["b"] * 300 + ["c"] * 2000 + [None] * 900)], SCHEMA)
    mixed = mix_sources(docs).toPandas()
    sums = mixed.groupby("source", dropna=False).agg({"size": "sum", "target": "first", "taken": "sum"})
    assert (abs(sums.taken - sums.target) <= 9).all() and (sums.target <= 3 * sums["size"] + 1e-6).all()
    assert abs(sums.target.sum() - sums["size"].sum()) < 1e-3
    assert sums.target["b"] == 3 * sums["size"]["b"]
    assert take_mix(docs).count() == mixed.copies.sum()


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(docs, file).toPandas().sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (ends - packed.length == packed.offset).all() and ends.max() <= 1024
    pieces = {k: g.sort_values("piece") for k, g in packed.groupby("doc_id")}
    encoder = Tokenizer.from_file(file)
    for doc, text, *_ in rows:
        ids = np.array(encoder.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = pieces[doc]
        assert own.length.sum() == len(ids) and (len(own) == 1 or len(ids) > 1024)
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in own.itertuples())


def test_encoder_gives_the_ids_of_the_library():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, encoder = Tokenizer.from_file(file), TextEncoder(file)
    assert encoder.fast
    characters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c} b{c}1 {c}{c} !{c} \n" for c in characters[i:i + 4096])
             for i in range(0, len(characters), 4096)]
    texts += ["", "it's <|endoftext|> <|endoftext|>they'll", "a" * 100_000, " " * 2_000_000 + "x", "\n \t" * 500_000]
    for text in texts:
        assert encoder.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_reaches_the_bound():
    plan = pack_lengths({6: 4, 4: 2, 3: 2, 2: 3, 1: 1}, 10)
    assert sum(times for _, times in plan) == 5


def test_token_counts_match_the_library(docs, rows):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    found = by_id(count_tokens(docs, file), "n_bytes", "n_tokens")
    assert found == {doc: (len((t or "").encode()), len(model.encode(t or ""))) for doc, t, *_ in rows}


def test_licences(spark):
    docs = spark.createDataFrame([
        (1, "Some prose.\nLicensed under the Apache License, Version 2.0.\nMore."),
        (2, "This work is licensed under the GNU General Public License, version 3. Licensed under CC BY-NC 4.0."),
        (3, "No licence here."), (4, None)], "doc_id long, text string")
    assert by_id(find_licences(docs), "licences") == {1: (["Apache-2.0"],), 2: (["CC-BY-NC-4.0", "GPL-3"],)}


def test_licences_in_wrapped_texts(spark):
    texts = [(licence.replace("{v}", v), " ".join(sentences).replace("{v}", v))
             for licence, versions, sentences in RULES for v in versions or ("",)]
    wrapped = [(name, between.join(textwrap.wrap(text, width, break_long_words=False)))  # web addresses stay whole
               for name, text in texts for width, between in ((80, "\n"), (30, "\r\n"), (60, "\n * "))]
    # A line may also hold the sentence alone, between others without a final point.
    wrapped += [(name, f"Some title\n{text}\nmore prose") for name, text in texts]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(wrapped)], "doc_id long, text string")
    assert by_id(find_licences(docs), "licences") == {i: ([name],) for i, (name, _) in enumerate(wrapped)}


def test_licences_as_files_state_them(spark):
    texts = {
        "LGPL-2.1-or-later": """/*
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 */""",
        "AGPL-3-or-later": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU Affero General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
        "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
        "GPL-2.0-only": "// SPDX-License-Identifier: GPL-2.0-only\nint main() {}",
    }
    texts["BSD-2-Clause"] = texts["BSD-3-Clause"].split("\n\n3.")[0]
    names = [*texts, "MIT", "ISC"]
    rows = [(None, texts.get(name, f"Header\nSPDX-License-Identifier: {name}")) for name in names]
    rows += [(None, "this\n***\n" * 20_000), (None, "This program is free software."), (None, "")]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.licences for r in found if r.licences) == sorted([name] for name in names)


def test_page_text(spark):
    pages = [
        (1, "https://a.example/x/1", "<nav>Menu</nav><article><h1>A &amp; B</h1><p>one\n two<p class='ad'>buy</article>"),
        (2, "https://a.example/x/2", "<div>Welcome</div><div>First story</div><div>Call us</div>"),
        (3, "https://a.example/x/3", "<div>Welcome</div><div>Second story</div><div>Call us</div><script>x</script>"),
        (4, None, None), (5, "https://b.example/", "<div id=comments>rant</div><p>alone")]
    found = {r.page_id: (r.text, r.n_chars) for r in
             extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: ("A & B\none two", 13), 2: ("First story", 11), 3: ("Second story", 12), 4: ("", 0),
                     5: ("alone", 5)}


def test_articles_lose_only_what_all_neighbours_have(spark):
    # Copies of one page, a passage that some pages quote, and a line that the host adds to each article.
    pages = [(i, f"https://a.example/{i:02}?from=feed", f"<article><h1>Story {i}</h1><p>Part {i}</p>"
              f"{'<p>A known quotation</p>' if i % 3 else ''}<p>Read more of our stories</p></article>") for i in range(40)]
    pages += [(100 + i, f"https://a.example/20/{i}", pages[20][2]) for i in range(60)]
    pages += [(200, "https://b.example/1", "<article><p>Read more of our stories</p></article>")]
    found = {r.page_id: r.text for r in extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)).collect()}
    expected = {i: f"Story {i}\nPart {i}" + "\nA known quotation" * (i % 3 > 0) for i in range(40)}
    assert found == expected | {100 + i: expected[20] for i in range(60)} | {200: "Read more of our stories"}


@pytest.mark.parametrize(("html", "lines"), [
    ("<article>one<svg/><p>two</article>", ["one", "two"]),
    ("<article class='post related'><p>x</article>", ["x"]),
    ("<article>t<article class='comment odd'>c</article></article>", ["t"]),
    ("<article><p title='1 > 0'>a < b</p><img alt=it's>c</article>", ["a < b", "c"]),
    ("<article>x" + "<a href='" * 200_000, ["x"]), ("<article>x" + "<b " * 400_000, ["x"]),
    ("<article>x" + "<script></script" * 100_000, ["x"]), ("", []), (None, [])])
def test_page_lines_of_odd_pages(html, lines):
    begin = time.process_time()
    assert [text for text, inside in page_lines(html) if inside] == lines
    assert time.process_time() - begin < 5


def test_shared_lines_are_a_longest_common_subsequence():
    pick = random.Random(6)
    for _ in range(300):
        a, b = ([pick.randrange(4) for _ in range(pick.randrange(9))] for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        found, rest = shared_lines(a, b), iter(b)
        assert len(found) == longest[-1][-1] and found == sorted(set(found)) and all(a[i] in rest for i in found)


@pytest.mark.parametrize("operator", [mark_copies, group_similar, mix_sources])
def test_clashing_columns_are_kept(spark, operator):
    names = ["sha", "chars", "shared", "hash", "left", "below", "whole", "target_", "root", "digest", "rep"]
    docs = spark.createDataFrame([(i, "some words " * i, "a", *range(len(names)), 9) for i in range(5)],
                                 "doc_id long, text string, source string, "
                                 + ", ".join(f"{n} int" for n in names) + ", n_shingles int")
    rows = operator(docs).select(*names).collect()
    assert [tuple(r) for r in rows] == [tuple(range(len(names)))] * 5


def test_stages_decide_by_row(spark):
    pick = random.Random(4)
    prose = [" ".join(pick.choices(["rain", "falls", "on", "quiet", "hills", "today", "again", "we", "wait"], k=80))
             for _ in range(6)]
    a, b, c, d, e, f = prose
    for ids in ([None] * 6, [7] * 6):
        def left(stage, *texts):
            rows = [(i, text, "en", "a", 1, "x") for i, text in zip(ids, texts)]
            return sorted(r.text for r in stage(spark, spark.createDataFrame(rows, SCHEMA), "").collect())

        assert left(corpus_pipeline.quality, a, "too short", b, c) == sorted([a, b, c])
        assert left(corpus_pipeline.exact_copies, a, b, a, c, b, d) == sorted([a, b, c, d])
        near = left(corpus_pipeline.near_copies, a, b, a + " end", c, d, b + " end")
        assert len(near) == 4 and {text.removesuffix(" end") for text in near} == {a, b, c, d}
        assert left(corpus_pipeline.source_mix, a, b, e, f) == sorted([a, b, e, f])


@pytest.mark.parametrize("operator", [remove_passages, remove_substrings, mark_copies, group_similar, reject_outliers,
                                      mix_sources, find_licences])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
