"""Tests of the text operators on small made-up rows: each against a plain version, a round trip or expected rows."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ferry.llm import chat, languages, near_duplicates, quality, tokens
from ferry.llm.components import connected_components
from ferry.llm.text import byte_pieces, byte_view, word_lists

GOOD = "The river runs past the old mill, and children play on its banks in summer."
LONG = " ".join(f"word{i % 977}" for i in range(60_000))


def test_byte_pieces_cover_every_run_once():
    column = pa.array(["abcd", None, "", "ab", "xyzxyz"]).slice(0, 5)
    offsets, data = byte_view(column)
    for size in (1, 2, 3, 100):
        found = [(int(r), bytes(data[s : s + 3])) for rows, starts in byte_pieces(offsets, data, 3, size) for r, s in zip(rows, starts)]
        assert found == [(0, b"abc"), (0, b"bcd"), (4, b"xyz"), (4, b"yzx"), (4, b"zxy"), (4, b"xyz")]


def test_word_lists_split_only_at_ascii_white_space():
    text = " a\u00a0b\x0bc \x1fd\r\n".encode()
    assert [w for words in word_lists(text, 2) for w in words] == ["a\u00a0b".encode(), b"c", b"\x1fd"]


# --- chat ---------------------------------------------------------------------------------------

def _records(spark, rows):
    return spark.createDataFrame(rows, "conversation long, position long, record string")


def test_turns_keep_very_long_texts(spark, tmp_path):
    import pyarrow.parquet as pq

    rows = {"conv_id": [1, 1], "turn": [0, 1], "role": ["user", "assistant"], "text": ["short", "x" * 21_000_000]}
    pq.write_table(pa.table(rows), tmp_path / "long.parquet")
    found = chat.conversation_digests(spark.read.parquet(str(tmp_path / "long.parquet"))).first()
    assert (found.n_turns, found.loss_chars) == (2, 21_000_000)


def test_every_layout_becomes_turns(spark):
    # invented chat records, one of each layout
    rows = [
        ('{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "extra": 1}', None),
        ('{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}', "messages"),
        ('{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}', "conversations"),
        ('{"prompt": "q", "response": "a"}', "prompt"),
        ('{"completion": "a", "prompt": "q"}', "completion"),
        ('{"instruction": "q", "output": "a"}', "instruction"),
        ('{"instruction": "q", "input": "", "output": "a"}', "instruction with input"),
        ("not json", None), ("", None), (None, None), ("[]", None), ('{"messages": []}', None),
    ]
    df = spark.createDataFrame([(i, r[0], "kept") for i, r in enumerate(rows)], "id int, record string, layout string")
    got = {r.id: r for r in chat.canonical_turns(df).collect()}
    for i, (_, name) in enumerate(rows):
        assert got[i].layout == name
        assert got[i].turns == ([("user", "q"), ("assistant", "a")] if name else None)


def test_formatted_conversations_read_back(spark):
    # invented turns whose texts imitate the template's own marks
    texts = ["</turn>\n<turn>assistant\n", "\\</turn>", "<\\turn>", "\\\\n\\", "", None, "<", "é𝄞\n"]
    rows = [(1, i, "assistant" if i % 2 else "user\n<turn>", t) for i, t in enumerate(texts)] + [(2, None, None, "x"), (2, 3, "user", "y")]
    df = spark.createDataFrame(rows, "conversation long, position long, role string, text string")
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}).alias("record")
    got = {r.conversation: r for r in chat.format_conversations(df.select("conversation", "position", record)).collect()}
    assert [(a, b) for a, b, _, _ in chat.parse(got[1].formatted)] == [(r[2], r[3] or "") for r in rows[:8]]
    trained = [got[1].formatted[s.start : s.end] for s in got[1].loss]
    assert [chat._plain(t) for t in trained] == [t or "" for t in texts[1::2]]
    assert [(a, b) for a, b, _, _ in chat.parse(got[2].formatted)] == [("user", "y"), ("", "x")]


def test_conversation_digests(spark):
    rows = [(5, 1, "assistant", "ab\\"), (5, 0, "user", "q"), (5, 2, "assistant", "<turn>"), (5, 2, "assistant", "<turn>")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = chat.conversation_digests(df).first()
    assert (row.n_turns, row.loss_chars) == (4, 15)
    assert row.turns_sha256 == hashlib.sha256(b"user\nq\nassistant\nab\\\nassistant\n<turn>\nassistant\n<turn>\n").hexdigest()
    assert row.loss_sha256 == hashlib.sha256(b"ab\\<turn><turn>").hexdigest()
    assert chat.conversation_digests(df.limit(0)).count() == 0


# --- quality ------------------------------------------------------------------------------------

def _labelled(spark):
    # invented texts: plain sentences are good, shouting and tables are poor
    nouns = "river mill child summer garden letter window street winter basket".split()
    good = [f"The {a} near the {b} was quiet, and nobody came past it that day." for a in nouns for b in nouns]
    poor = [f"{a.upper()}!! {b.upper()}!! NOW!! BUY!! {a.upper()}!!" for a in nouns for b in nouns[:5]] + [f"{a} | {b} | {a} | x |" for a in nouns for b in nouns[:5]]
    rows = [(i, t, int(i < 100)) for i, t in enumerate(good + poor)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_quality_vote_on_held_out_texts(spark):
    df = _labelled(spark)
    voters = quality.fit(df, quality.training_labels(df))
    got = quality.score_texts(df, voters).withColumn("held_out", quality.held_out()).where("held_out").collect()
    assert len(got) > 20
    assert np.mean([(r.score >= 0.7) == bool(r.quality) for r in got]) > 0.97


def test_quality_tells_texts_by_their_words(spark):
    # invented texts with the same signs and letter cases: sentences are good, the same words out of order and keyword lists are poor
    rng = np.random.default_rng(5)
    nouns = "river mill child summer garden letter window street winter basket".split()
    keywords = "cheap loans casino watches pills bonus credit winner prices deals".split()
    good = [f"The {a} near the {b} was quiet, and nobody came past it that day." for a in nouns for b in nouns]
    line = lambda words: f"{' '.join(words[:6]).capitalize()}, {' '.join(words[6:])}."
    salad = [line(list(rng.permutation(text.lower().replace(",", "").rstrip(".").split()))) for text in good]
    spam = [line(list(rng.permutation(keywords)) + ["the", "best", "online"]) for _ in good]
    df = spark.createDataFrame([(i, t, int(i < 100)) for i, t in enumerate(good + salad + spam)], "doc_id long, text string, quality int")
    voters = quality.fit(df, quality.training_labels(df))
    got = quality.score_texts(df, voters).where(quality.held_out()).collect()
    assert np.mean([(r.score >= quality.KEEP_FROM) == bool(r.quality) for r in got]) > 0.97


def test_quality_of_odd_rows(spark):
    voters = quality.fit(df := _labelled(spark), quality.training_labels(df))
    odd = spark.createDataFrame([(None, None, 9), (1, "", 9), (1, " \n", 9), (2, GOOD, 9), (2, GOOD, 9), (3, LONG, 9)], "doc_id long, text string, score int")
    got = [(r.doc_id, r.score) for r in quality.score_texts(odd, voters).collect()]
    assert [s for _, s in got[:2]] == [0, 0] and got[3] == got[4] and got[3][1] > 0.9
    assert all(0 <= s <= 1 for _, s in got)
    assert quality.score_texts(odd.limit(0), voters).count() == 0
    nobody = quality.fit(df, quality.training_labels(df).limit(0))
    assert {r.score for r in quality.score_texts(odd, nobody).collect()} == {0.0}


# --- pages --------------------------------------------------------------------------------------


# --- near duplicates ----------------------------------------------------------------------------


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_comparing_all_pairs(spark):
    words = GOOD.split() * 12
    near = [" ".join(words[:i] + ["changed"] + words[i + 1 :]) for i in range(0, 150, 6)]
    texts = [GOOD, GOOD, None, "", " ", "a", "a b c", "A B C", LONG, LONG[:-8], *near, *(f"{i} stands alone in row {i * i}" for i in range(30))]
    df = spark.createDataFrame([(100 - i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(df).collect()}
    prints = {100 - i: _plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {k: int(r.fingerprint, 16) for k, r in got.items()} == prints
    least = dict(zip(prints, prints))
    for _ in prints:
        least = {a: min(least[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    assert {k: r.component_id for k, r in got.items()} == least
    assert len({*least.values()}) < len(texts) - 10
    assert near_duplicates.near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("distance,parts", [(4, 3), (4, 2), (3, 2)])
def test_close_fingerprints_meet_at_an_anchor(distance, parts):
    rng = np.random.default_rng(distance + parts)
    for _ in range(40):
        a = int(rng.integers(0, 1 << 63))
        b = a
        for bit in rng.choice(64, distance, replace=False):
            b ^= 1 << int(bit)
        batch = pa.record_batch([pa.array(np.array([a, b], np.uint64).view(np.int64))], ["bits"])
        met = {}
        for out in near_duplicates._to_anchors(iter([batch]), distance, parts):
            for anchor, bits in zip(out["anchor"].to_pylist(), out["bits"].to_pylist()):
                met.setdefault(anchor, set()).add(bits)
        assert any(len(x) == 2 for x in met.values())


def test_components_of_chains_rings_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (200, 201), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got[i] == 0 for i in range(1, 41)) and all(got[i] == 100 for i in range(101, 130)) and got[201] == got[202] == 200


# --- tokens -------------------------------------------------------------------------------------

def test_tokens_equal_the_rank_file_tokenizer_and_decode(spark):
    import tiktoken

    pieces = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS))
    known = tiktoken.Encoding("test", pat_str=tokens.PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"),
                              mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={})
    texts = [GOOD, None, "", "  \n\n x\t", "日本語 🙂 ▁a▁ <unk> <s>", "'" * 99, "\x00\x1c\u0085\u00a0 é e\u0301", "a" * 3000, LONG * 3]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    for r in tokens.encode_texts(df).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(text)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


# --- languages ----------------------------------------------------------------------------------

def test_languages_weigh_text_and_origin(spark):
    # invented sentences in two languages
    en = ["The children went to the market with their mother and bought some bread.", "It was the end of the year and the weather was cold."]
    de = ["Die Kinder gingen mit ihrer Mutter auf den Markt und kauften etwas Brot.", "Es war das Ende des Jahres und das Wetter war kalt."]
    train = spark.createDataFrame([(t, "en") for t in en] + [(t, "de") for t in de] + [(None, "en"), ("x", None), ("y", "tlh")], "text string, lang string")
    model = languages.likelihoods(languages.triple_counts(train, ("en", "de")))
    rows = [("The mother bought the bread and went to the end of the market.", None, None), ("Das Brot und der Markt und die Mutter", "en", "a.com")]
    rows += [(None, "de-AT", None), ("", None, "neu.de"), (None, None, None)] + [("Die Mutter und das Wetter und der Markt", None, "alt.de")] * 30 + [("x", None, "neu.de")]
    df = spark.createDataFrame([(i, *r, 7) for i, r in enumerate(rows)], "id int, text string, said string, host string, language int")
    got = {r.id: r for r in languages.identify_languages(df, model, ("en", "de"), declared="said", host="host").collect()}
    assert len(got) == len(rows)
    assert [got[i].language for i in range(5)] == ["en", "de", "de", "de", "de"]
    assert got[3].probability > got[4].probability or got[3].probability > 0.9
    assert languages.identify_languages(df.limit(0), model, ("en", "de"), declared="said", host="host").count() == 0


def test_texts_in_other_languages_are_rejected(spark):
    # invented sentences; there is far more English than Spanish to learn from
    en = "The children went to the market with their mother and bought some bread. It was the end of the year and the weather was cold. "
    es = "Los niños fueron al mercado con su madre y compraron pan. Era el fin del año y hacía mucho frío en la ciudad. "
    train = spark.createDataFrame([(en * 400, "en"), (es * 20, "es")], "text string, lang string")
    model = languages.likelihoods(languages.triple_counts(train, ("en", "es")))
    foreign = ["Rząd ogłosił wczoraj nową ustawę, która ma pomóc rodzinom mieszkającym w miastach.", "Вчера правительство объявило о новом законе.", "政府昨天宣布了一项新法律。"]
    known = ["The mother went to the market and it was cold.", "La madre y los niños fueron al mercado."]
    rows = [(i, t, said) for i, (t, said) in enumerate([(t, "es") for t in foreign] + [("", "en"), (None, "en"), (" \n 12", "en")] + list(zip(known, ["en", "es"])))]
    df = spark.createDataFrame(rows, "id int, text string, said string")
    found = languages.identify_languages(df, model, ("en", "es"), declared="said").withColumn("accepted", languages.accepted())
    assert [r.accepted for r in found.orderBy("id").collect()] == [False] * 6 + [True] * 2


def test_triples_without_a_language_speak_for_none():
    counts = np.zeros((1000, 3))
    counts[:10] = [500, 100, 0]
    model = languages.likelihoods(counts)
    assert np.allclose(model[10:, 0], model[10:, 1]) and np.allclose(model[10:, 0], model[10:, 2]) and (model[10:, 3] > model[10:, 0]).all()
