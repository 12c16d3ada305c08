"""Text operators against plain Python on small rows, odd ones included."""

import base64
import hashlib
import itertools
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import tiktoken

from retention.llm import bpe, chat, contamination, language, neighbours, secrets, sections, shards, shingle_join, texts, toxicity
from retention.llm.links import components

ODD = [None, "", " ", "a", "\n\n", "Ünïcödé 漢字 😀  x", "it's we'll 's", "A " * 300]
LOWER = {c: c + 32 for c in range(65, 91)}


def documents(spark, values):
    """Texts with ids and columns that are named like results."""
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(values)], "doc_id long, text string, score string, node int")


def sentences(seed, count, words=40):
    rng = random.Random(seed)
    return [" ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(60)) for _ in range(words)) for _ in range(count)]


def test_token_counts_and_round_trip(spark):
    docs = documents(spark, ODD + ODD + ["one two\n\nthree" * 50])
    coded = {r.doc_id: r for r in bpe.encode_texts(docs).collect()}
    plain = bpe.Tokenizer.from_str(bpe.read_vocabulary())
    values = dict((r.doc_id, r.text) for r in docs.collect())
    for i, r in coded.items():
        assert r.intact and r.score == "x" and r.tokens == plain.encode(values[i] or "", add_special_tokens=False).ids
    back = bpe.decode_tokens(bpe.encode_texts(docs)).collect()
    assert all(r.decoded == (r.text or "") for r in back)
    for r in sections.section_tokens(docs).collect():
        assert r.n_tokens == len(coded[r.doc_id].tokens) == sum(s.n_tokens for s in r.sections)
        assert "".join((r.text or "")[s.begin : s.end] for s in r.sections) == (r.text or "")


def test_boundary_token_goes_to_the_section_with_most_of_it():
    got = sections.tokens_by_section(np.array([0, 2, 6]), np.array([2, 6, 8]), np.array([0, 3, 5, 8]))
    assert got.tolist() == [1, 1, 1]  # the token over 2-6 has 1, 2 and 1 characters in the three sections
    assert sections.tokens_by_section(np.array([0]), np.array([4]), np.array([0, 2, 4])).tolist() == [1, 0]


def test_every_character_is_split_as_the_library_does():
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = bpe.character_kinds()[texts.code_points(every)]
    for kind, pattern in ((bpe.LETTER, r"\p{L}"), (bpe.NUMBER, r"\p{N}"), (bpe.SPACE, r"\s")):
        parts = tiktoken.Encoding("split", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={}).encode_ordinary(every)
        assert "".join(c for c, k in zip(every, kinds == kind) if k) == bytes(parts).decode()


def test_digests_equal_those_of_tiktoken(spark):
    values = ODD + ["".join(map(chr, random.Random(n).choices([*range(0x20, 0xD800), *range(0xE000, 0x11000)], k=300))) for n in range(40)] + ["x  \n y's 12٣ ʼn\U00016d40"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    split = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    coder = tiktoken.Encoding("own", pat_str=split, mergeable_ranks=ranks, special_tokens={})
    sha = lambda x: hashlib.sha256(x).hexdigest()
    for r in bpe.token_digests(documents(spark, values)).collect():
        ids = coder.encode_ordinary(values[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(" ".join(map(str, ids)).encode()), sha((values[r.doc_id] or "").encode()))


def test_long_texts_are_cut_without_effect(spark, monkeypatch):
    values = sentences(1, 5, 400) + ODD
    coder = bpe.BytePairs(bpe.read_vocabulary())
    whole, words = coder.encode(values), texts.words(values, shingle_join.WORDS)
    grams = lambda: toxicity.present(values, np.ones(2**toxicity.BUCKET_BITS, bool), texts.lower_table())
    held = grams()
    monkeypatch.setattr(texts, "BLOCK", 60)
    assert all((a == b).all() for a, b in zip(whole, coder.encode(values)))
    assert all((a == b).all() for a, b in zip(words, texts.words(values, shingle_join.WORDS)))
    assert all(np.array_equal(a, b) for a, b in zip(held, grams()))


def test_passages_match_brute_force(spark):
    items = sentences(2, 6, 20) + ["short item", "", None]
    values = ODD + sentences(3, 5) + ["Some " + items[0].upper() + " more", "x " * 400 + items[1][:120] + " y", "a SHORT, item here", items[2]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    split = lambda v: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (v or "").translate(LOWER))
    windows = defaultdict(set)
    for i, item in enumerate(items):
        w = split(item)
        for k in range(max(1, len(w) - 12)) if w else ():
            windows[tuple(w[k : k + 13])].add(str(i))
    found = contamination.find_passages(documents(spark, values), bench).collect()
    assert len(found) == len(values)
    for r in found:
        w, hit, ids = split(values[r.doc_id]), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if names := windows.get(tuple(w[k : k + size])):
                    hit |= set(range(k, k + size))
                    ids |= names
        assert (r.n_words, len(r.hits), r.item_ids) == (len(w), len(hit), sorted(ids))
    small = contamination.find_passages(documents(spark, values), bench.where("text is null")).collect()
    assert all(not r.hits for r in small)
    cut = {r.doc_id: r.text for r in contamination.without_passages(contamination.find_passages(documents(spark, values), bench)).collect()}
    assert cut[len(ODD) + 5].split() == ["Some", "more"] and cut[0] is None


def test_passages_are_the_same_in_several_blocks(spark, monkeypatch):
    items = sentences(2, 6, 20)
    docs, bench = documents(spark, [items[0] + " " + items[5], *ODD]), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    run = lambda: sorted((r.doc_id, len(r.hits), r.item_ids) for r in contamination.find_passages(docs, bench, keep=["doc_id"]).collect())
    once = run()
    monkeypatch.setattr(contamination, "ITEM_CHARACTERS", 400)
    assert run() == once and once[0][1:] == (40, ["0", "5"])


def test_near_duplicates_match_brute_force(spark):
    rng, values = random.Random(4), list(ODD) + ODD
    for base in sentences(5, 6, 60):
        words = base.split()
        for _ in range(7):  # a chain of copies, each a little further from the first
            words[rng.randrange(len(words))] = "edit" + str(rng.random())
            values.append(" ".join(words))
    sets = []
    for v in values:
        w = re.findall(r"[^\x20\x09-\x0D]+", (v or "").translate(LOWER))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(values)))
    for a, b in itertools.combinations(range(len(values)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    got = sorted(shingle_join.shingle_components(documents(spark, values)).collect())
    assert [tuple(r) for r in got] == [(i, len(s), component[i]) for i, s in enumerate(sets)]


def test_near_duplicates_without_or_with_repeated_ids(spark):
    one, two, three, four = sentences(9, 4)
    near = lambda v: v + " end"
    rows = [(5, one), (None, one), (7, one), (3, near(one)), (None, two), (None, near(two)), (8, three), (8, three), (8, four), (9, near(four)), (None, None), (8, " ")]
    got = shingle_join.shingle_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    classes = sorted(((r.doc_id or 0, r.component_id or 0) for r in got if r.n_shingles))
    assert classes == [(0, 0), (0, 0), (0, 3), (3, 3), (5, 3), (7, 3), (8, 8), (8, 8), (8, 8), (9, 8)]
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got if not r.n_shingles) == [(0, 0), (8, 8)]


def test_signature_tree_loses_no_similar_pair():
    rng = np.random.default_rng(0)
    sets = [set(rng.choice(4000, 100, replace=False).tolist()) for _ in range(30)]
    sets += [set(list(s)[: len(s) - k]) for k, s in enumerate(sets)]
    bits = np.zeros((len(sets), 256), bool)
    for i, s in enumerate(sets):
        bits[i, [x % 256 for x in s]] = True
    batches = shingle_join.similar_leaves(np.packbits(bits, axis=1).view(np.uint64), np.array([len(s) for s in sets]), np.arange(len(sets)), None, 75)
    pairs = {pair for a, b in batches for pair in zip(a.tolist(), b.tolist(), strict=True)}
    wanted = {(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert wanted <= {tuple(sorted(p)) for p in pairs} and len(pairs) < 400


def test_connecting_links_join_all_similar_sets_once():
    values = [" ".join(f"w{i}" for i in range(k, k + 100)) for k in (0, 3, 6, 9, 500, 503, 900)]
    sets = shingle_join.ExactSets(values, np.array([0, 1, 2, 2, 4, 5, 6]), 5, 75)
    a, b = np.array(list(itertools.combinations(range(7), 2))).T
    assert len(sets.connect(a, b)) == 3 and sets.connect(a, b) == []
    assert sets.label[0] == sets.label[3] and len(set(sets.label.tolist())) == 3


def test_near_duplicates_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "TREE", 300)
    test_near_duplicates_match_brute_force(spark)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_empty_tables(spark):
    docs = documents(spark, []).limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert shingle_join.shingle_components(docs).count() == 0
    assert contamination.find_passages(docs, bench).count() == 0
    assert bpe.encode_texts(docs).count() == 0
    assert language.identify(docs, language.train(spark.createDataFrame([], "text string, lang string"))).count() == 0
    assert toxicity.score_texts(docs, toxicity.train(spark.createDataFrame([], "text string, toxic int"))).count() == 0
    assert secrets.find_secrets(docs, secrets.train(secrets.labelled_findings(docs))).count() == 0
    assert neighbours.nearest(*[spark.createDataFrame([], "vec_id long, embedding array<float>")] * 2).count() == 0
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_shards_hold_each_row_once(spark, tmp_path):
    docs = documents(spark, ODD * 20)
    rows = shards.write_shards(docs, str(tmp_path / "out"), shards=4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(ODD) * 20))
    for shard in range(4):
        slots = sorted((r.slot, r.doc_id) for r in rows if r.shard == shard)
        assert [s for s, _ in slots] == list(range(len(slots))) and [d for _, d in slots] != sorted(d for _, d in slots)
    both = docs.select(shards.shard_of("doc_id", 4).alias("a"), shards.shard_of("doc_id", 5).alias("b")).collect()
    assert all(r.a == r.b or r.b == 4 for r in both)


def test_crowded_ids_are_spread_over_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shards, "BUCKET", 4000)
    values = [(7, "same text")] * 300 + [(7, f"text {i}") for i in range(100)] + [(None, None)] * 200 + [(i, None) for i in range(50)]
    docs = spark.createDataFrame(values, "doc_id long, text string")
    placed, buckets = shards._in_buckets(docs, "doc_id", "text", 4, 0)
    held = [r["count"] for r in placed.groupBy("_bucket").count().collect()]
    assert sum(held) == 650 and len(held) <= buckets and max(held) < 60  # a bucket has room for 20
    rows = shards.write_shards(docs, str(tmp_path / "out"), shards=4).collect()
    assert sorted(map(repr, ((r.doc_id, r.text) for r in rows))) == sorted(map(repr, values))
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len({r.shard for r in rows if r.doc_id == 7}) == 1
    assert shards.write_shards(docs.limit(0), str(tmp_path / "none")).count() == 0


def test_chat_turns_come_back(spark):
    # Made-up turns, some of which look like control strings.
    said = ["<|end|>\n<|user|>", "\\", "|", "<", "", None, "a\\|b <|assistant|>"]
    rows = [(1, n, ("user", "assistant")[n % 2], s) for n, s in enumerate(said)] + [(2, 0, "assistant", "first"), (2, 0, "assistant", "first"), (3, None, None, None)]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    turns = "".join(f"{('user', 'assistant')[n % 2]}\n{s or ''}\n" for n, s in enumerate(said))
    learned = "".join(s or "" for s in said[1::2])
    assert (got[1].n_turns, got[1].turns_sha256, got[1].loss_sha256) == (len(said), hashlib.sha256(turns.encode()).hexdigest(), hashlib.sha256(learned.encode()).hexdigest())
    assert (got[1].in_order, got[2].in_order, got[2].n_turns, got[3].n_turns) == (True, False, 2, 1)


def test_secrets_by_rule_and_mask(spark):
    # Made-up credentials.
    values = ["api_key: 'abcdef123'", "token=short", "AKIA" + "A1" * 8 + " and " + "0f" * 12, "PASSWORD = abc.def-ghi", "ſecret=abcdefgh", None, ""]
    found = {r.doc_id: r for r in secrets.find_secrets(documents(spark, values), None).collect()}
    kinds = [[s.kind for s in found[i].secrets] for i in range(len(values))]
    assert kinds == [["assign"], [], ["access", "hex"], ["assign"], [], [], []]
    masked = {r.doc_id: r.text for r in secrets.without_secrets(secrets.find_secrets(documents(spark, values), None)).collect()}
    assert masked[2] == "[secret] and [secret]" and masked[3] == "[secret]" and masked[5] is None


def test_network_tells_keys_from_numbers(spark):
    # Made-up keys among order numbers.
    rng = random.Random(8)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(20))
    number = lambda: "order-" + "".join(rng.choice("0123456789") for _ in range(16))
    values = [f"the secret: {key()} and {number()} of today" for _ in range(150)]
    network = secrets.train(secrets.labelled_findings(documents(spark, values)))
    other = secrets.labelled_findings(documents(spark, [f"the secret: {key()} and {number()} of today" for _ in range(50)])).collect()
    scores = network.probability([r.found for r in other])
    assert np.mean((scores >= network.threshold) == [r.label == 1 for r in other]) >= 0.95


def test_network_knows_keys_for_which_it_has_no_rule(spark):
    # Made-up keys. Access keys are held back from training; tokens that may be secrets have no label.
    rng = random.Random(9)
    key = lambda letters, size: "".join(rng.choice(letters) for _ in range(size))
    mixed = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    values = [f"{a} token = {key(mixed, 24)} {b} AKIA{key(mixed, 20)} {a} docs/Getting-started-2024 {b}" for a, b in itertools.pairwise(sentences(11, 120, 12))]
    findings = secrets.labelled_findings(documents(spark, values + ODD))
    assert {r.kind for r in findings.collect()} == {"assign", "access", None}
    assert secrets.recall_on_unknown(findings, "access") >= 0.9 and secrets.recall_on_unknown(findings, "hex") is None
    assert [secrets.is_plain(x) for x in ("order-2024-000117", "docs/Getting-started", "MAX_VALUE=10", "a1b2c3d4e5f6a7b8", "x/9fK2")] == [True, True, True, False, False]
    unknown = secrets.labelled_findings(documents(spark, ["see k9X2mQ7vLp4Tz8Rw1 here"])).collect()
    assert unknown == []


def test_network_reads_whole_candidates(spark, monkeypatch):
    # Made-up keys, the network knows one by the letters "zq".
    network = secrets.Network()
    network.filters[:], network.output[:] = 0, 0
    network.filters[3, ord("z"), 0] = network.filters[4, ord("q"), 0] = 1
    network.bias[0], network.bias[-1], network.output[0] = -1, -5, 10
    path = "static/part1/" * 20
    values = [path + "zq81k2", "zq81k2" + path, path + " zq", path, path[:130] + "zq" + path, "a1" * 8 + " " * 27 + "zq", "a1" * 8 + " " * 26 + "zq"]
    flagged = lambda: [[(s.kind, s.begin, s.end) for s in r.secrets] for r in secrets.find_secrets(documents(spark, values), network).orderBy("doc_id").collect()]
    once = flagged()
    assert once == [[("network", 0, 266)], [("network", 0, 266)], [("network", 0, 260)], [], [("network", 0, 392)], [], [("network", 0, 16)]]
    pieces = [secrets.surroundings(v, a) for v in values[:1] for a in range(len(path) + 6 - 23)]
    assert np.isclose(network.highest(secrets.stretches(values[0], 0, 266)).max(), network.probability(pieces).max())
    monkeypatch.setattr(secrets, "WINDOWS", 7)
    monkeypatch.setattr(secrets, "READ", 100)
    assert [x for v in values for x in [network.highest(secrets.stretches(v, 0, len(v.split()[0]))).max() >= 0.5]] == [bool(x) for x in once]


@pytest.mark.parametrize("count", [3, 400])
def test_neighbours_recall(spark, count):
    rng = np.random.default_rng(count)
    vectors = rng.normal(size=(count, 12)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900 + i, vectors[0].tolist()) for i in range(20)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [1.0, None] * 6), (2004, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest(frame, frame.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    hits = total = 0
    for q, v in rows:
        if q % 100 == 0:
            near = sorted((float(np.linalg.norm(np.array(v, float) - np.array(w, float))), i) for i, w in rows if i != q)[:10]
            hits, total = hits + len({i for _, i in near} & set(got[q])), total + len(near)
    assert hits >= 0.9 * total and got[0] == list(range(900, 910))


def test_neighbours_recall_when_lists_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "COMPARED", 0)
    test_neighbours_recall(spark, 400)


def test_few_lists_are_probed_where_vectors_have_clusters():
    rng = np.random.default_rng(6)
    spread = rng.normal(size=(3000, 32)).astype(np.float32)
    clustered = (spread[:40] * 5)[rng.integers(0, 40, 3000)] + spread * 0.1
    few, many = (neighbours.Index(np.arange(3000), v, 3000) for v in (clustered, spread))
    assert few.probed < len(few.centroids) // 4 < len(many.centroids) // 2 < many.probed


def test_neighbours_among_copies_of_long_vectors(spark):
    vectors = np.random.default_rng(3).normal(size=(80, 64)).astype(np.float32) * 4
    frame = spark.createDataFrame([(100 * i + copy, v.tolist()) for i, v in enumerate(vectors) for copy in range(12)], "vec_id long, embedding array<float>")
    got = neighbours.nearest(frame, frame.where("vec_id % 100 = 0")).collect()
    assert sorted((r.query_id, r.vec_id, r.score) for r in got) == [(100 * i, 100 * i + copy, 0.0) for i in range(80) for copy in range(1, 11)]


def test_classifiers_on_held_out_rows(spark):
    values = sentences(6, 200)
    marked = [v + (" you rotten scoundrel" if i % 2 else "") for i, v in enumerate(values)]
    train = spark.createDataFrame([(v, i % 2) for i, v in enumerate(marked[:150])], "text string, toxic int")
    scored = toxicity.score_texts(documents(spark, marked[150:] + ODD), toxicity.train(train)).collect()
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in scored if r.doc_id < 50) and all(r.score < 0.5 for r in scored if r.doc_id >= 50)

    words = {"xx": "lorem ipsum dolor amet consectetur", "yy": "zwölf große boxkämpfer jagen viktor"}
    speak = lambda lang, n: " ".join(random.Random(n).choices(words[lang].split(), k=30))
    model = language.train(spark.createDataFrame([(speak(x, n), x) for x in words for n in range(20)], "text string, lang string"))
    found = language.identify(documents(spark, [speak("xx", 99), speak("yy", 98), speak("xx", 97) + ". " + speak("yy", 96), "123", None]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found[:2]] == ["xx", "yy"] and [s.lang for s in found[2].spans] == ["xx", "yy"]
    assert [(r.lang_pred, r.score) for r in found[3:]] == [("und", 0.0)] * 2


def test_best_sequence_equals_trying_all():
    rng = np.random.default_rng(2)
    lengths = [5, 0, 1, 6, 3]
    scores, before = rng.normal(size=(15, 3)).astype(np.float32) * 3, np.concatenate([[0], np.cumsum(lengths)])
    labels = language.best_sequence(scores, before, switch=2.0)
    value = lambda own, path: sum(own[i, x] for i, x in enumerate(path)) - 2.0 * sum(x != y for x, y in zip(path, path[1:]))
    for a, b in zip(before[:-1], before[1:]):
        best = max(value(scores[a:b], path) for path in itertools.product(range(3), repeat=b - a))
        assert np.isclose(value(scores[a:b], labels[a:b].tolist()), best)


def test_many_languages_and_long_texts(spark, monkeypatch):
    speak = lambda lang, n, k=30: " ".join(random.Random(n).choices(["".join(random.Random(100 * lang + w).choices("abcdefghijklmnopqrstuvwxyz", k=7)) for w in range(12)], k=k))
    model = language.train(spark.createDataFrame([(speak(x, n), f"l{x:03d}") for x in range(150) for n in range(3)], "text string, lang string"))
    values = [speak(x, 50) for x in range(150)] + [speak(3, 1, 20_000) + " " + speak(140, 2, 60)]
    run = lambda: language.identify(documents(spark, values), model).orderBy("doc_id").collect()
    found = run()
    assert [r.lang_pred for r in found[:150]] == [f"l{x:03d}" for x in range(150)]
    assert [(s.lang, s.words) for s in found[150].spans] == [("l003", 20_000), ("l140", 60)]
    monkeypatch.setattr(language, "SCORES", 1000)
    assert run() == found


def test_language_mix_report(spark, tmp_path):
    words = {"xx": "lorem ipsum dolor amet consectetur", "yy": "zwölf große boxkämpfer jagen viktor"}
    speak = lambda lang, n, k=60: " ".join(random.Random(n).choices(words[lang].split(), k=k))
    rows = [(n, speak(x, n), x, "a") for n, x in enumerate(["xx", "yy"] * 20)] + [(n, speak("xx", n, 300) + " " + speak("yy", n), "xx", "b") for n in range(50, 53)]
    rows += [(60, None, "xx", "b"), (61, "", None, None), (62, speak("yy", 3) + ", " + speak("xx", 4), None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.source: tuple(r)[1:] for r in language.language_mix_report(spark, str(tmp_path)).collect()}
    assert got == {"a": (40, 0, 0.0), "b": (4, 3, 0.75), None: (2, 1, 0.5)}


def test_samples_of_huge_tables_are_not_empty(spark):
    share = lambda limit, count: (texts.sample_bound(limit, count) + 2**63 + 1) / 2**64
    assert np.isclose(share(20_000, 50_000_000_000), 4e-7) and share(20, 10) == share(0, 0) == 1
    assert 150 < texts.sample_of(spark.range(10_000), "id", 200).count() < 250
