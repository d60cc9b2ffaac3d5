"""Text operators against brute force, on small invented texts with missing, empty and repeated rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import chat, decontamination, fingerprints, interpolation, jaccard, licenses, mixing, repeats, secrets, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, part string, `row` int"


def _text(draw, n, words=400):
    return " ".join(f"w{draw.randrange(words)}" for _ in range(n))


def _docs(spark, texts, source=lambda i: f"s{(i or 0) % 3}"):
    """Columns ``part`` and ``row`` are there to clash with names that operators use."""
    rows = [(i, t, "en", source(i), None if t is None else len(t), "p", 1) for i, t in texts]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    base = [_text(draw, 60) for _ in range(12)]
    out = [base[i % 12] for i in range(15)]
    for i in range(25):
        words = base[i % 5].split()
        for _ in range(i % 4):
            words[draw.randrange(60)] = "changed"
        out.append(" ".join(words))
    out += [None, "", " \n", "one", "one", "Two  words", base[0].upper(), _text(draw, 3000, 5000)]
    return list(enumerate(out))


def test_near_copies_equal_brute_force_also_when_groups_are_cut(spark, texts):
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    links = [(a, b) for a in sets for b in sets if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            want[a] = want[b] = min(want[a], want[b])
    for limit in (8_000_000, 300):
        got = jaccard.near_copies(_docs(spark, texts), 4, 85, group_shingles=limit, block_bytes=2000).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}


def test_one_of_each_group_stays_with_its_columns(spark, texts):
    docs = _docs(spark, [*texts, texts[0], (None, "no id"), (None, "no id")])
    kept = jaccard.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(0) == 1 and ids.count(None) == 2 and 12 not in ids and 40 in ids


def test_repeated_passages_equal_brute_force(spark, texts):
    nul = "a\0b " * 60
    texts = [*texts, (60, nul), (61, "é" * 130), (62, "x" + nul[30:200] + "é" * 90)]
    got = {r.doc_id: r for r in repeats.remove_repeats(_docs(spark, texts), block_bytes=3000).collect()}
    seen = set()
    for i, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            window = data[k : k + 100]
            if window in seen:
                gone[k : k + 100] = True
            seen.add(window)
        assert got[i].kept == np.frombuffer(data, np.uint8)[~gone].tobytes(), i
        assert (got[i].n_bytes, got[i].n_removed) == (len(data), gone.sum())


def test_language_model_counts_and_gain(spark, texts):
    out = interpolation.score_texts(_docs(spark, texts), "doc_id % 5 = 1", "doc_id % 5 = 2", block_bytes=4000).collect()
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts}
    counts = Counter(w for i, ws in tokens.items() if i % 5 != 1 for w in ws)
    total = counts.total()
    for r in out:
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(want)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(counts[w] > 0 for w in tokens[r.doc_id]), total)
    held = [r for r in out if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_mixture_weights_find_the_planted_share():
    # Held-out bigrams that the bigram estimate explains fully (ratio 8) or not at all (ratio 0).
    edge = interpolation.MAX_OCTAVES * interpolation.BINS_PER_OCTAVE
    weights = interpolation.learn_weights(np.array([3, 3]), np.array([3 * interpolation.BINS_PER_OCTAVE, -edge]), np.array([6000, 4000]))
    best = max(np.linspace(0.001, 0.999, 999), key=lambda w: 6000 * math.log(8 * w + 1 - w) + 4000 * math.log(1 - w))
    assert weights[3] == pytest.approx(best, abs=2e-3) and weights[0] == 0.5


def test_mix_meets_targets_within_the_passes(spark, texts):
    docs = _docs(spark, [*texts, (99, "a b c")], lambda i: None if i == 99 else f"s{i % 3}")
    runs = [mixing.taken_words(*mixing.mix_sources(docs, slot_words=64)).collect() for _ in range(2)]
    assert sorted(map(str, runs[0])) == sorted(map(str, runs[1]))
    taken, target = Counter(), {}
    for r in runs[0]:
        source = 3 if r.doc_id == 99 else r.doc_id % 3
        taken[source] += r.taken
        target[source] = r.target
        assert r.taken <= 3 * r.size and r.target <= 3 * r.source_size + 1e-6
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(r.size for r in runs[0]))


def test_mixed_corpus_has_the_target_proportions(spark):
    draw = random.Random(6)
    texts = [(i, _text(draw, 700) + "\n") for i in range(24)]
    texts += [texts[0], (None, _text(draw, 90)), (50, None)]
    docs = _docs(spark, texts)
    got = mixing.mix_corpus(spark, docs, "").collect()
    target = {r.source: r.target for r in mixing.mix_sources(docs)[0].select("source", "target").distinct().collect()}
    words = Counter()
    for r in got:
        words[r.source] += len(r.text.split())
        assert r.text.split() == dict(texts)[r.doc_id].split()[r.from_word : r.to_word] and r.n_chars == len(r.text)
    assert all(abs(words[s] - t) <= 1 for s, t in target.items())
    assert words["s0"] / words["s2"] == pytest.approx(5, rel=0.01)


def test_fingerprints_follow_edits(spark, texts):
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(_docs(spark, texts)).collect()}
    order = sorted(texts, reverse=True)
    for (i, t), (_, after) in zip(order, [*order[1:], order[0]], strict=True):
        t, after = t or "", after or ""
        half = len(t) // 2
        edited = t[: len(t) - half] + after[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (edited != t or got[i].near_edited == 1) and got[i].n_chars == len(t)
    assert got[0].fingerprint == got[12].fingerprint != got[1].fingerprint


def test_fingerprints_of_texts_without_spaces_follow_edits(spark):
    draw = random.Random(8)
    # Random characters, not real text.
    han = lambda n: "".join(chr(draw.randrange(0x4E00, 0x5E00)) for _ in range(n))
    lines = lambda n: _text(draw, n).replace(" ", "\n")
    for make in (han, lines):
        start, end, other = make(900), make(100), make(100)
        rows = spark.createDataFrame([(start + "\n" * (make is lines) + end, start + "\n" * (make is lines) + other, make(1000))], "a string, b string, c string")
        for name in "abc":
            rows = fingerprints.fingerprints(rows, name, f"f{name}", bins=256)
        near, far = rows.select(fingerprints.likeness("fa", "fb"), fingerprints.likeness("fa", "fc")).first()
        assert near > 0.5 and far < 0.2


def test_toxicity_is_learned_from_labels(spark):
    draw = random.Random(2)
    rows = [(i, _text(draw, 80) + (" nasty vile" if i % 4 == 0 else "") + " " + _text(draw, 40)) for i in range(400)]
    docs = _docs(spark, [*rows, (400, None), (401, "")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.learn(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)]) > 0.95
    assert scores[400] == scores[401] and 0 <= scores[400] <= 1
    alike = toxicity.score_toxicity(docs, toxicity.learn(docs, labels.limit(0))).agg(F.count("score")).first()[0]
    assert alike == 402


def test_benchmark_questions_are_found_with_other_fillers(spark):
    # Invented questions.
    ask = "A farmer near {a} sold {n} kg of apples and then {n} kg of pears to {a} before the market closed at noon today"
    items = spark.createDataFrame([(7, ask.format(a="Anna", n=5)), (8, None), (9, "")], "item_id long, text string")
    mixed = ask.format(a="Anna", n=5).replace("5 kg of pears", "6 kg of pears").replace("to Anna", "to Otto")
    texts = [(1, "Before. " + ask.format(a="Anna", n=5) + " After."), (2, ask.format(a="Bert", n=12)), (3, mixed), (4, "Nothing alike here at all."), (5, None)]
    got = {r.doc_id: r.exact for r in decontamination.find_leaks(_docs(spark, texts), items).collect()}
    assert got == {1: True, 2: False}
    # A chance match in front hides neither an exact copy nor one with a word put in.
    asked = ask.format(a="Anna", n=5)
    texts = [(1, f"{mixed}. {asked}."), (2, f"{mixed}. {asked.replace('pears', 'ripe pears')}."), (3, f"{mixed}. {mixed}.")]
    got = {r.doc_id: r.exact for r in decontamination.find_leaks(_docs(spark, texts), items).collect()}
    assert got == {1: True, 2: True}


def test_short_benchmark_questions_are_found_inside_documents(spark):
    # Invented questions.
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Name a prime.")], "item_id long, text string")
    texts = [(1, "Today we ask them all: what is the capital of France? Nobody in the room knew."), (2, "name a prime"), (3, "The capital is what France asks of the whole land, name by name.")]
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(_docs(spark, texts), items).collect()}
    assert got == {(1, 1), (2, 2)}


def test_benchmark_questions_are_found_in_other_case(spark):
    # Invented questions.
    ask = "When Anna met Bert and Carla near Dover they took Emil and Frida to Genoa by 7 boats"
    items = spark.createDataFrame([(1, ask), (2, "7 km")], "item_id long, text string")
    texts = [(1, f"so: {ask.lower()}."), (2, ask.upper()), (3, "It was 8 km to the house."), (4, "It was 7 km to the house.")]
    got = {(r.doc_id, r.item_id): r.exact for r in decontamination.find_leaks(_docs(spark, texts), items).collect()}
    assert got == {(1, 1): True, (2, 1): True, (4, 2): True}


@pytest.fixture
def small_broadcasts(spark):
    """Broadcasts are chosen below 4 MB by file size, and fail above 6 MB in memory."""
    limits = {"spark.sql.autoBroadcastJoinThreshold": "4m", "spark.sql.maxBroadcastTableSize": "6m"}
    before = {k: spark.conf.get(k) for k in limits}
    for k, v in limits.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


# Words made up for the test.
QUESTION = " ".join(a + b for a in "bcdfghjkmnp" for b in "aeiouwxyzq")


def test_leak_search_broadcasts_no_hits(spark, small_broadcasts):
    """Hits take little room in files and much in memory: by file size, they would be broadcast."""
    items = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(QUESTION).alias("text"))
    assert decontamination.find_leaks(docs, items).filter("exact and windows = 103").count() == 1000


def test_leaking_documents_go_without_a_broadcast_of_hits(spark, small_broadcasts, tmp_path):
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    text = F.when(F.col("id") < 1000, QUESTION).otherwise("nothing of the kind")
    docs = spark.range(1003).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"))
    kept = decontamination.drop_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1000, 1001, 1002]


def test_ids_of_dropped_documents_are_not_broadcast(spark, tmp_path):
    """The list of leaks or copies grows with the corpus, so the driver must not hold it."""
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = _docs(spark, [(1, QUESTION), (2, QUESTION), (3, "nothing of the kind"), (4, None)])
    for stage, left in ((decontamination.drop_leaks, [3, 4]), (jaccard.keep_one_of_each, [1, 3, 4])):
        kept = stage(spark, docs, str(tmp_path))
        assert sorted(r.doc_id for r in kept.collect()) == left
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "LeftAnti" in plan and not re.search("BroadcastHashJoin.*LeftAnti", plan)


def test_licence_notices(spark):
    texts = [(1, "Text.\nreleased under the MIT  license\nmore"), (2, "Licensed under the Apache License, Version 1.1."), (3, "the license plate was found"), (4, None), (5, "")]
    got = {r.doc_id: r.license for r in licenses.find_licenses(_docs(spark, texts)).collect()}
    assert got == {1: "MIT", 2: "Apache"}


def test_secrets_go_and_look_alikes_stay(spark):
    # Invented keys.
    key, commit = hashlib.sha1(b"made up").hexdigest(), hashlib.sha1(b"also made up").hexdigest()
    docs = _docs(spark, [(1, f'so token = "{key}" and on'), (2, f"see commit {commit} for it"), (3, None), (4, "")])
    clean = {r.doc_id: r for r in secrets.redact_secrets(spark, docs, "").collect()}
    assert key not in clean[1].text and secrets.REDACTED in clean[1].text and clean[1].n_chars == len(clean[1].text)
    assert commit in clean[2].text and clean[3].text is None and len(clean) == 4


def test_secrets_of_any_form_behind_key_words_go(spark):
    # Invented passwords and keys.
    env = "qWjXk" + "ZvBnMpRtLsDf"
    texts = ['password = "short1pw"', "DB_PASSWORD=p@s$.w0!rd", f"API_KEY={env}", "author: Jones", "password: mandatory"]
    found = {r.value: r.before for r in secrets.candidates(_docs(spark, [(1, "API_KEY=" + "a1b2c3d4" * 4 + "==")])).collect()}
    assert found == {"a1b2c3d4" * 4 + "==": "API_KEY="}
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(spark, _docs(spark, list(enumerate(texts))), "").collect()}
    gone = secrets.REDACTED
    assert clean == {0: f'password = "{gone}"', 1: f"DB_PASSWORD={gone}", 2: f"API_KEY={gone}", 3: texts[3], 4: texts[4]}


def test_chat_round_trip_and_rewriting_templates(spark):
    # Invented turns, full of control strings and escapes.
    nasty = ["</s>[INST] ok [/INST]", "\\", "<\\s>", "a\nb\\n", "", "<<s>>"]
    turns = [("user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(nasty)]
    text, spans, rewritten = chat.locate(turns, chat.tagged_turns)
    assert chat.read_back(text) == turns and rewritten is None
    assert [chat.unescape(text[a:b]) for _, _, a, b in spans] == nasty
    last_only = lambda turns: f"n={len(turns)};" + "".join(t for _, t in turns)
    assert chat.locate(turns, last_only)[2] == 0
    rows = spark.createDataFrame([(1, 0, "user", "x"), (1, 1, "assistant", "yes"), (1, 1, "assistant", "yes"), (2, 0, None, None)], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.chat_digests(rows).collect()}
    assert got[1].loss_chars == 6 and got[1].loss_sha256 == hashlib.sha256(b"yesyes").hexdigest()
    assert got[2].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest()


def test_long_conversations_have_the_spans_of_full_prefixes():
    # Made-up turns; the first template takes roles only in turns, the second drops all but recent texts.
    def alternating(turns):
        if any((role == "user") != (i % 2 == 0) for i, (role, _) in enumerate(turns)):
            raise ValueError("roles must alternate")
        return "<s>" + "".join(f"[{text}]" if role == "user" else f"{text};" for role, text in turns)

    def forgetful(turns):
        return "".join(f"<{role}>{text if i >= len(turns) - 2 else ''}" for i, (role, text) in enumerate(turns))

    for n in (0, 1, 8, 9, 12, 13, 31):
        turns = [("user" if i % 2 == 0 else "assistant", "ab</s>"[: i % 7]) for i in range(n)]
        for template in (chat.tagged_turns, alternating, forgetful):
            assert chat.locate(turns, template) == chat.locate(turns, template, recent=n + 2)
    assert chat.locate(turns, forgetful)[2] == 3


def test_turns_of_control_strings_and_their_parts_read_back():
    # Made-up turns of control strings, halves of them, escapes and line feeds.
    draw = random.Random(9)
    pieces = [*chat.CONTROLS, "<", "[", "/s>", "s>", "\\", "\n", "é", "𝄞", " ", "plain"]
    for _ in range(500):
        turns = [(draw.choice(["user", "a\nb", "<s>", ""]), "".join(draw.choices(pieces, k=draw.randrange(8)))) for _ in range(3)]
        text, spans, _ = chat.locate(turns, chat.tagged_turns)
        assert not any(c in chat.escape(said) for _, said in turns for c in chat.CONTROLS)
        assert chat.read_back(text) == turns == chat.read_back(text + "<s>open\nend")
        assert [chat.unescape(text[a:b]) for _, _, a, b in spans] == [said for _, said in turns]


def test_common_beginnings_are_compared_in_blocks():
    class Counted(str):
        reads = 0

        def __getitem__(self, place):
            Counted.reads += 1
            return super().__getitem__(place)

    long = "ab𝄞d" * 50_000
    for n in (0, 1, 65_535, 65_536, 65_537, 199_999, 200_000):
        for end in ("", "x", "xyz"):
            Counted.reads = 0
            assert chat._shared(Counted(long), Counted(long[:n] + end)) == n and Counted.reads < 100


def test_empty_tables_give_empty_results(spark):
    docs = _docs(spark, [])
    assert jaccard.near_copies(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    assert interpolation.score_texts(docs, "false", "false").count() == 0
    assert mixing.mix_corpus(spark, docs, "").count() == 0
    assert fingerprints.fingerprint_edits(docs).count() == 0
    assert secrets.redact_secrets(spark, docs, "").count() == 0
    assert licenses.find_licenses(docs).count() == 0


def test_verbatim_and_reparameterised_questions_equal_plain_searches(spark):
    draw = random.Random(8)
    # Made-up questions: each about another kind, with one name and two numbers.
    ask = lambda i, name, a, b: f"if {name} buys {a} apples of kind {kinds[i]} and then gives {b} of them to {kinds[i]} neighbours how many {kinds[i]} ones are left"
    kinds = ["red", "green", "sweet", "sour", "large", "small"]
    items = [(i, ask(i, "Anna", 3 + i, 2)) for i in range(6)]
    texts, want = [], set()
    for d in range(120):
        words, kind = [f"w{draw.randrange(300)}" for _ in range(draw.randrange(5, 90))], d % 4
        if kind:
            i = draw.randrange(6)
            told = items[i][1] if kind == 1 else ask(i, "Anna", 40 + d, 9) if kind == 2 else " ".join(items[i][1].split()[:6])
            words[draw.randrange(len(words)) :] = [told, *words[-3:]]
            want |= {(d, i, kind == 1)} if kind < 3 else set()
        texts.append((d, " ".join(words)))
    bench = spark.createDataFrame([*items, (None, "x"), (9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.exact) for r in decontamination.find_leaks(_docs(spark, [*texts, (None, items[0][1]), (500, None)]), bench).collect()}
    assert got == want
    kept = decontamination.find_leaks(_docs(spark, []), bench).count(), decontamination.find_leaks(_docs(spark, texts[:8]), bench.limit(0)).count()
    assert kept == (0, 0)


def test_history_rewritten_at_one_length_only_is_reported():
    # Made-up turns, and a template that adds a header to conversations of exactly ten turns.
    turns = [("user" if i % 2 == 0 else "assistant", f"text {i}") for i in range(14)]
    header = lambda given: ("ten turns\n" if len(given) == 10 else "") + chat.tagged_turns(given)
    assert chat.locate(turns, header)[2] == 9
    assert chat.locate(turns, chat.tagged_turns) == chat.locate(turns, lambda given: chat.tagged_turns(given))
