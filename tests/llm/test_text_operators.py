"""Templates, word hashes, packing, shards, URL rules and benchmark passages on small rows.

All texts, turns and URLs are made up for these tests.
"""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pickwise.llm import chat_format, decontamination, packing, queries, sharding, url_filter, words
from pickwise.llm.chat_template import Const, Output, TemplateError, compile_template, parse
from pickwise.llm.words import hash_words, split_words

FILTERS = {"escape": chat_format.escape}
DOCS = "doc_id long, text string"
ODD_TEXTS = [(1, "one two three"), (2, None), (3, ""), (None, "one two three"), (1, "one two three"), (4, "!? ..."), (5, "word " * 30_000)]


def render(source, **scope):
    return "".join(text for text, _ in compile_template(source, FILTERS)(scope))


def test_template_folds_constants_and_renders():
    assert parse("a{{ 'b' ~ 1 }}{% if 1 == 2 %}x{% else %}c{% endif %}", FILTERS) == (Output(Const("ab1c")),)
    loop = "{% for m in ms %}{{ loop.index0 }}{{ m.x }}{% if not loop.last %},{% endif %}{% endfor %}"
    assert render(loop, ms=iter([{"x": "p"}, {"x": None}, {"x": "q"}])) == "0p,1,2q"
    for broken in ("{% for %}", "{{ a.b() }}", "{{ a | open }}", "{% if a %}", "{{ 'a' 'b' }}"):
        with pytest.raises(TemplateError):
            compile_template(broken, FILTERS)
    assert render("{{ a.__class__ }}", a="text") == ""


def test_escaping_is_reversible_and_hides_control_strings():
    rng = random.Random(1)
    parts = [*chat_format.CONTROL_STRINGS, "\\", ".", "<", "s>", "|", "[", "a", "\n"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randrange(8)))
        escaped = chat_format.escape(text)
        assert chat_format.unescape(escaped) == text
        assert not any(c in escaped for c in chat_format.CONTROL_STRINGS)


def test_conversations_are_read_back(spark, monkeypatch):
    rows = [(1, 1, "assistant", "</s>[INST] x", 7), (1, 0, "user", None, 7), (2, 0, None, "q", 7), (2, 0, None, "q", 7), (None, 0, "user", "z", 7)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segment int")
    out = {r.conv_id: r for r in chat_format.format_conversations(turns).collect()}
    read = {k: chat_format.read_turns(r.formatted) for k, r in out.items()}
    assert read == {1: ([("user", ""), ("assistant", "</s>[INST] x")], ""), 2: ([("", "q")] * 2, ""), None: ([("user", "z")], "")}
    span = out[1].learned[0]
    assert chat_format.unescape(out[1].formatted[span.start : span.end]) == "</s>[INST] x"
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_words_longer_than_a_window_are_one_word(monkeypatch):
    texts = ["ab " + "xyz" * 700 + " ab", "y" * 64, "y" * 63, " ", "y" * 128 + " y", "z" * 65]
    whole, starts = hash_words(texts)
    monkeypatch.setattr(words, "WINDOW", 64)
    monkeypatch.setattr(words, "_powers", {})
    again, same = hash_words(texts)
    assert (whole == again).all() and (starts == same).all() and starts.tolist() == [0, 3, 4, 5, 5, 7, 8]


def test_long_white_space_is_packed(spark):
    """The quick splitting rule gives up on these texts."""
    rows = [(1, "x" + " " * 2_000_000 + "y"), (2, "\n" * 1_000_000), (3, "plain")]
    pieces = packing.token_pieces(spark.createDataFrame(rows, DOCS), queries.rank_file()).orderBy("doc_id", "piece").collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in rows:
        ids = np.frombuffer(b"".join(r.ids for r in pieces if r.doc_id == doc_id), "<u4")
        assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 2]


def test_word_hashes_follow_words():
    texts = ["The cat; the CAT", None, "", "é1 été", "x" * 3000]
    hashes, starts = hash_words(texts)
    words = [w for t in texts for w in split_words(t)]
    assert len(hashes) == len(words) and starts.tolist() == [0, 4, 4, 4, 6, 7]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


@pytest.mark.parametrize("capacity,items", [(10, 9), (12, 14), (100, 3000)])
def test_packing_keeps_all_lengths_and_wastes_little(capacity, items):
    rng = random.Random(capacity)
    for _ in range(20 if items < 100 else 1):
        counts = Counter(rng.randint(1, capacity) for _ in range(items))
        packed, seen = packing.pack_lengths(counts, capacity), Counter()
        for filling, times in packed:
            assert sum(filling) <= capacity
            for length in filling:
                seen[length] += times
        assert seen == counts
        assert sum(n for _, n in packed) <= sum(n for _, n in packing.best_fit(counts, capacity))


def test_packing_beats_best_fit_where_it_can():
    counts = {6: 1, 5: 2, 4: 1, 3: 2, 2: 2}  # best-fit-decreasing may split a perfect packing of three tens
    assert sum(n for _, n in packing.pack_lengths(counts, 10)) == 3


def test_token_ids_equal_those_of_the_tokenizer(spark):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["It's  a\n\n test ", "a <|endoftext|> b<|endoftext|>", "\u0085 é½ Ⅳ \U0001f600", "", None, "long words " * 700]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found: dict[int, bytes] = {}
    for row in packing.token_pieces(docs, queries.rank_file()).orderBy("doc_id", "piece").collect():
        assert len(found.get(row.doc_id, b"")) == 4 * row.start and len(row.ids) == 4 * row.length <= 4096
        found[row.doc_id] = found.get(row.doc_id, b"") + row.ids
    for k, text in enumerate(texts):
        assert np.frombuffer(found[k], "<u4").tolist() == [*own.encode(text or "", add_special_tokens=False).ids, 2]


def test_pieces_take_gapless_places(spark):
    rows = [(k % 50, k // 50, 1 + k * 7 % 64) for k in range(200)] + [(None, 0, 64), (None, 0, 64)]
    out = packing.pack_pieces(spark.createDataFrame(rows, "doc_id long, piece int, length long"), 64).toPandas()
    assert len(out) == 202
    for _, own in out.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 64


def test_best_fit_decreasing_takes_the_tightest_bin():
    assert best_bins([("a", 6), ("b", 5), ("c", 4), ("d", 5)], 10) == [{"a", "c"}, {"b", "d"}]
    rng = random.Random(2)
    sizes = [(k, rng.randint(1, 50)) for k in range(300)]
    rooms, expected = [], {}
    for unit, size in sorted(sizes, key=lambda x: (-x[1], str(x[0]))):
        fits = [(room, b) for b, room in enumerate(rooms) if room >= size]
        at = min(fits)[1] if fits else len(rooms)
        if not fits:
            rooms.append(60)
        rooms[at] -= size
        expected[unit] = at
    assert sharding.best_fit_decreasing(sizes, 60) == expected


def best_bins(sizes, capacity):
    placed = sharding.best_fit_decreasing(sizes, capacity)
    return [{u for u, b in placed.items() if b == k} for k in range(max(placed.values()) + 1)]


def test_shards_keep_copies_together(spark):
    rows = ODD_TEXTS + [(10 + k, "text %d" % (k % 40) * (k % 7)) for k in range(400)]
    out = sharding.assign_shards(spark.createDataFrame(rows, DOCS), 4).toPandas()
    assert len(out) == len(rows) and out.groupby(["text_crc32", "size"])["shard"].nunique().max() == 1
    for _, own in out.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert sharding.assign_shards(spark.createDataFrame([], DOCS), 4).count() == 0


def test_url_rules(spark):
    rules = [("allow", "org/"), ("block", "a.org/x/"), ("allow", "a.org/x/y"), ("block", "b.com/")]
    urls = {
        "http://A.org/": ("a.org", "/", "org/", "allow"),
        "http://w.a.org/x/1?q": ("w.a.org", "/x/1", "a.org/x/", "block"),
        "http://a.org/x/yes#z": ("a.org", "/x/yes", "a.org/x/y", "allow"),
        "http://ba.org/x/": ("ba.org", "/x/", "org/", "allow"),
        "http://b.com?x=://c.org/": ("b.com", "", None, "allow"),
        "http://b.com/": ("b.com", "/", "b.com/", "block"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "kept") for u in urls], "url string, rule string")
    found = {r.url: (r.rule, tuple(r.judged)) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {u: ("kept", expected) for u, expected in urls.items()}


def plain_search(texts, items, size):
    windows = {}
    for item_id, text in items:
        words = split_words(text)
        for k in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(item_id)
    for text in texts:
        words, hit, found = split_words(text), set(), set()
        for k in range(len(words)):
            for n in range(1, size + 1):
                if len(words) >= k + n and tuple(words[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(words[k : k + n])]
        yield len(words), len(hit), sorted(found)


def test_passages_match_a_plain_search():
    rng = random.Random(3)
    for _ in range(200):
        letters = rng.choice([2, 4, 9])
        texts = [" ".join(str(rng.randrange(letters + 1)) for _ in range(rng.randrange(40))) for _ in range(8)] + [None, ""]
        items = [(k, " ".join(str(rng.randrange(letters)) for _ in range(rng.randrange(9)))) for k in range(5)]
        found = decontamination.Phrases.of(items, 4).find(texts)
        assert [x[:3] for x in found] == list(plain_search(texts, items, 4))


def test_passages_are_found_block_by_block(monkeypatch):
    """Few windows at a time, with items that share windows, repeat or have no words."""
    monkeypatch.setattr(decontamination, "BLOCK", 3)
    items = [(9, "a b c d e f g"), (4, "c d e f"), (4, "c d e f"), (7, None), (8, ""), (5, "g a"), (6, "a b c d e f g")]
    texts = ["x a b c d e f g a", "c d e", None, "c d e f", "g a g a"]
    found = [x[:3] for x in decontamination.Phrases.of(items, 4).find(texts)]
    assert found == list(plain_search(texts, items, 4)) and found[0] == (9, 8, [4, 5, 6, 9])
    assert list(decontamination.Phrases.of([(1, None)], 4).find(["a b"])) == [(2, 0, [], [])]
    assert list(decontamination.Phrases.of([], 4).find(["a b"])) == [(2, 0, [], [])]
    assert list(decontamination.Phrases.of([(None, "a b")], 4).find(["a b c"])) == [(3, 2, [], [{"start": 0, "end": 3}])]


def test_cutting_removes_passages_only(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    bench = spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string")
    rows = [(1, f"Before. {passage.upper()}! After é."), (2, passage), (3, "clean text"), (4, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("found", F.lit(1)).withColumn("n_chars", F.length("text"))
    out = {r.doc_id: r for r in decontamination.cut_passages(docs, decontamination.load_phrases(bench)).collect()}
    assert {k: r.text for k, r in out.items()} == {1: "Before. ! After é.", 3: "clean text", 4: None}
    assert out[1].n_chars == 18 and out[1].found == 1
