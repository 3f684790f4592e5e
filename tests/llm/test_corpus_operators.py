"""Corpus operators against brute force on small tables that the tests make up."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sortiekit.llm import decontamination, licenses, packing, personal_data, toxicity
from sortiekit.llm.columns import bounded_sample
from sortiekit.llm.line_dedup import drop_repeated_lines
from sortiekit.llm.ngram_join import linked_documents
from sortiekit.llm.packing import pack_documents
from sortiekit.llm.quality_rules import POLICIES, ablations, passes, rule_ledger
from sortiekit.llm.quotations import link_replies
from sortiekit.llm.shards import assign_shards, even_tree, with_new_shard

WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id long, text string, line string, row string"


def texts(seed=5, count=60):
    """Copies and near copies of a few texts, alone standing texts, and odd rows."""
    rng = random.Random(seed)
    originals = [[rng.choice(WORDS) for _ in range(rng.choice([30, 60, 200]))] for _ in range(8)]
    made = []
    for i in range(count):
        words = list(rng.choice(originals)) if i % 3 else [rng.choice(WORDS) for _ in range(50)]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        made.append((i, " ".join(words)))
    odd = [(90, None), (91, ""), (92, " \n "), (93, "one two"), (94, "ONE\ttwo"), (94, "ONE\ttwo"), (None, made[1][1]), (95, "x " * 30_000)]
    return made + odd


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "a column of another table", "row") for i, t in texts()], DOCS).repartition(3).cache()


def test_linked_documents_equal_brute_force(docs):
    rows = texts()
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = defaultdict(list)
    for g, (doc_id, _) in zip(group, rows):
        smallest[g] += [doc_id] if doc_id is not None else []
    expected = Counter((doc_id, len(s), min(smallest[g], default=None)) for g, s, (doc_id, _) in zip(group, sets, rows))
    found = linked_documents(docs, size=4, percent=80).drop("text_set").collect()
    assert Counter(map(tuple, found)) == expected


def test_large_families_are_searched_in_blocks(docs, monkeypatch):
    whole = Counter(map(tuple, linked_documents(docs, size=4, percent=80).collect()))
    monkeypatch.setattr("sortiekit.llm.ngram_join.BLOCK_SHINGLES", 150)
    assert Counter(map(tuple, linked_documents(docs, size=4, percent=80).collect())) == whole


def test_repeated_lines_go_and_all_else_stays(spark):
    rows = [(i, f"Menu\nown {i}\n\n menu ", "x", "y") for i in range(4)] + [(9, None, None, None), (9, "MENU", None, None), (9, "own 1\n", None, None)]
    found = drop_repeated_lines(spark.createDataFrame(rows, DOCS), min_documents=5, report="lines")
    assert found.columns == ["doc_id", "text", "line", "row", "lines"]
    assert Counter((r.doc_id, r.text, *r.lines) for r in found.collect()) == Counter(
        [(i, f"own {i}\n", 4, 2) for i in range(4)] + [(9, "", 1, 0), (9, "", 1, 1), (9, "own 1\n", 2, 0)])


def test_packing_is_a_round_trip_with_little_room_left(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=256, with_ids=True).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    expected = Counter(tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in texts() if i not in (None, 94))
    known = pieces[pieces.doc_id.notna() & (pieces.doc_id != 94)].sort_values(["doc_id", "piece"])
    assert Counter(tuple(np.concatenate(list(g.ids))) for _, g in known.groupby("doc_id")) == expected
    used = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert (used.cumsum() <= 256).all() and used.ngroups <= 1.05 * pieces.length.sum() / 256 + 1


@pytest.mark.parametrize("text", ["", " ", "a  b", " a", "a ", "a \n b", "don't <|endoftext|> x", "é 你好   ok"])
def test_cached_words_encode_like_whole_texts(text):
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for _ in range(2):
        assert encoder.encode(text) == encoder._encode(text).tobytes()


@pytest.mark.parametrize("text", ["one <|endoftext|> two", "<|endoftext|>", "a<|endoftext|>b c", "a  <|endoftext|>\n b", "x <|endoftext|><|endoftext|> <|endoftext|"])
def test_added_tokens_encode_like_the_tokenizer(text):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    expected = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    encoder = packing.Encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for _ in range(2):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_a_new_shard_only_takes_rows(docs):
    tree = even_tree(12)
    placed = assign_shards(docs, tree, with_new_shard(tree, "12")).toPandas()
    assert ((placed.grown_shard == placed.shard) | (placed.grown_shard == "12")).all()
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard").slot)
    assert len(placed) == len(texts()) and placed[placed.doc_id == 94].shard.nunique() == 1


def test_rules_are_stored_once_and_read_by_policies(docs):
    ledger = rule_ledger(docs).cache()
    for row in ledger.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        twice = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (row.ledger.n_words, row.ledger.n_repeat_words) == (len(words), len(twice))
    cost = {r.rule: r.n_failed_alone for r in ablations(ledger, 2).collect()}
    assert set(cost) == set(POLICIES[2])
    failures = ledger.select(passes(F.col("ledger.failures"), 2).alias("ok"), "ledger.failures").collect()
    assert sum(cost.values()) == sum(not r.ok and r.failures.bit_count() == 1 for r in failures)


def test_very_long_texts_repeat_no_words_by_chance(spark):
    numbers = F.sequence(F.lit(1), F.lit(6_000_000))
    text = F.array_join(F.transform(numbers, lambda i: i.cast("string")), " ")
    assert rule_ledger(spark.range(1).select(text.alias("text"))).first().ledger.n_repeat_words == 0


def test_replies_are_linked_through_their_quotes(spark):
    # messages made up for the test
    rows = [("a", 1, "Shall we meet?\n\nAt noon."), ("b", 2, "Yes.\n\nOn Monday, A wrote:\n> Shall we  meet?\n>\n> At noon."),
            ("c", 3, "> > at NOON.\n> Yes.\nFine"), ("d", 4, "> nobody wrote this\nHm"), ("e", None, "> Yes."), (None, 5, None)]
    found = link_replies(spark.createDataFrame(rows, "message_id string, sent int, body string")).collect()
    assert {r.message_id: tuple(r)[1:] for r in found} == {
        "a": ("a", None, 0, "Shall we meet?\n\nAt noon."), "b": ("a", "a", 1, "Yes."), "c": ("a", "b", 2, "Fine"),
        "d": ("d", None, 0, "Hm"), "e": ("e", None, 0, ""), None: (None, None, 0, "")}


def test_conversations_with_equal_answers_stay_apart(spark):
    # messages made up for the test
    rows = [("p1", 1, "Lunch?"), ("q1", 2, "Cinema?"), ("p2", 3, "> Lunch?\nYes."), ("q2", 4, "> Cinema?\nYes."),
            ("p3", 5, "> Yes.\n> > Lunch?\nFine"), ("q3", 5, "> Yes.\n> > Cinema?\nFine"), ("r", 6, "> Yes.\nWhat?"),
            ("twice", 0, "Me first"), ("twice", 9, "> Last\nMe again"), ("last", 8, "> Me first\nLast"), ("deep", 9, ">" * 5000 + "Yes.")]
    found = link_replies(spark.createDataFrame(rows, "message_id string, sent int, body string")).collect()
    assert {r.message_id: (r.conversation_id, r.reply_to, r.depth) for r in found} == {
        "p1": ("p1", None, 0), "p2": ("p1", "p1", 1), "p3": ("p1", "p2", 2), "q1": ("q1", None, 0), "q2": ("q1", "q1", 1),
        "q3": ("q1", "q2", 2), "r": ("q1", "q2", 2), "twice": ("twice", None, 0), "last": ("twice", "twice", 1), "deep": ("q1", "q2", 2)}


def test_latest_writer_of_a_common_passage(spark):
    """Equals a search through all earlier messages, however the messages are dealt; made-up texts."""
    rng = random.Random(8)
    rows = [(f"m{i}", rng.randrange(300), rng.choice(["Hello", f"Hello\n\nI am {i % 7}", f"> Hello\n{rng.choice('xyz')}"])) for i in range(400)]
    found = link_replies(spark.createDataFrame(rows, "message_id string, sent int, body string").repartition(5)).collect()
    messages = {name: (sent, text) for name, sent, text in rows}
    for row in found:
        sent, body = messages[row.message_id]
        before = [(when, name, text) for name, when, text in rows if text.startswith("Hello") and when < sent]
        whole = [message for message in before if message[2] == "Hello"]  # these agree with the whole quote
        assert row.reply_to == (max(whole or before, default=(0, None))[1] if body.startswith(">") else None)


def test_edit_distance_and_planted_items():
    rng = random.Random(3)
    for _ in range(200):
        pattern, text = ([rng.randrange(4) for _ in range(rng.randrange(1, n))] for n in (9, 20))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            above, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
        assert decontamination.closest(pattern, text)[0] == min(row)
    item = " ".join(WORDS[:20])
    changed = item.replace("w7 ", "Other ").replace("w15 ", "")
    index = decontamination.ItemIndex([(1, item), (2, "")], 0.2)
    text = f"before {changed} after"
    (found,), nothing, empty = index.find([text, " ".join(WORDS[100:200]), ""])
    assert text[found["start"] : found["end"]] == changed and found["edits"] == 2 and not nothing and not empty


def test_short_items_count_as_whole_lines_only():
    index = decontamination.ItemIndex([(1, "Yes"), (2, "in the end")], 0.2)
    assert index.find(["He said yes.\nAnd in the end so did she.", "so\n yes.\nno"]) == [[], [{"item_id": 1, "edits": 0, "start": 4, "end": 8}]]


def test_licence_notices_are_found_in_place():
    index = licenses.TemplateIndex(licenses.NOTICES)
    for name, notice in licenses.NOTICES.items():
        text = f"{' '.join(WORDS)} {notice}\n{' '.join(WORDS)}"
        found = {f["license"]: text[f["start"] : f["end"]] for f in index.find(["", text])[1]}
        assert found[name] == notice
        (alone,) = index.find([notice])
        assert name in {f["license"] for f in alone if notice[f["start"] : f["end"]] == notice}
    assert index.find([" ".join(WORDS), "", "Licensed under"]) == [[], [], []]
    assert index.find([""]) == [[]]


def test_whole_licences_with_small_changes(spark, tmp_path):
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    for name, licence in licenses.LICENSE_TEXTS.items():
        changed = licence.replace("software", "program", 1).replace("any purpose", "all purposes", 1).replace("HOLDERS", "OWNERS")
        between = " ".join(WORDS)
        text = f"{between}\n{changed}\n{between}\nReleased under the MIT License."
        whole, notice = index.find([text])[0]
        assert whole["license"] == name and 0.8 <= whole["contained"] <= 1
        begin = text.index(changed)
        assert begin <= whole["start"] < begin + 100 and begin + len(changed) - 100 < whole["end"] <= begin + len(changed)
        assert notice["license"] == "MIT" and text[notice["start"] : notice["end"]] == "Released under the MIT License."
    half = index.find([licenses.LICENSE_TEXTS["MIT-full"][:400]])[0]
    assert [found["license"] for found in half] == ["MIT-text"]

    house = " ".join(f"term{i % 90} of{i} use" for i in range(900))  # a long licence made up for the test
    (tmp_path / "House-1.0.txt").write_text(house)
    own = licenses.licenses_in(spark, str(tmp_path))
    assert own == {"House-1.0": house}
    rows = spark.createDataFrame([(f"so {house} end",), (None,), ("",)], "text string")
    assert [[(f.license, f.start, f.end) for f in row.found] for row in rows.select(
        licenses.license_notices(rows["text"], own).alias("found")).collect()] == [[("House-1.0", 3, 3 + len(house))], [], []]


def test_personal_data_patterns_and_field():
    # addresses and numbers made up for the test
    text = "Mail ab.c@mail.example.com, +1 (555) 010-0199 or 10.0.0.255; 300.1.1.1 isn't one. Card 4111 1111 1111 1111."
    found = [(kind, text[a:b]) for kind, a, b in personal_data.pattern_spans(text)]
    assert found == [("email", "ab.c@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199")]
    model = personal_data.fit([f"call +1 (555) 010-{i:04d} now, or b{i}@x{i}.example.com today" for i in range(60)] + ["take 5 of 7"] * 30)
    assert {"phone", "email"} == {kind for kind, *_ in model.decode("call +1 (555) 010-9999 now, or me@here.example.com today, 5 of 7")}
    assert personal_data.fit([]).spans("a" * 100_000 + "@") == ([], [])


def test_toxicity_of_held_out_texts():
    rng = random.Random(1)
    plain = lambda: [rng.choice(WORDS) for _ in range(40)]
    rude = lambda: " ".join([*plain(), f"grumble{rng.choice('abcdef')}", *plain()])  # an insult made up for the test
    model = toxicity.fit([rude() for _ in range(40)] + [" ".join(plain()) for _ in range(200)], [True] * 40 + [False] * 200)
    emissions = toxicity._Emissions(model)
    text = rude().replace("grumble", "grumblez")
    (bad, *clean) = toxicity.score_texts([text, *(" ".join(plain()) for _ in range(50)), ""], model, emissions)
    assert bad["score"] > 0.5 and "grumblez" in text[bad["spans"][0]["start"] : bad["spans"][0]["end"]]
    assert max(c["score"] for c in clean) < 0.3
    assert toxicity.score_texts(["grumblea"], toxicity.fit([], []), toxicity._Emissions(toxicity.fit([], [])))[0]["score"] < 0.01


def test_pipeline_handles_odd_and_empty_tables(spark, docs, scratch_dir):
    import corpus_pipeline

    docs.select("doc_id", F.lit(0).alias("toxic")).write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, " ".join(WORDS[:20])), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for name, table in (("all", docs), ("none", docs.limit(0))):
        kept = table
        for step, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, kept, scratch_dir).write.parquet(f"{scratch_dir}/{name}-{step}")
            before, kept = kept, spark.read.parquet(f"{scratch_dir}/{name}-{step}")
            assert kept.columns == before.columns or step == 4
        assert (kept.count() > 0) == (name == "all")
        assert all(len(piece.ids) == piece.length and zlib.crc32(np.array(piece.ids, "<u4").tobytes()) == piece.ids_crc32 for piece in kept.collect())


def test_unrelated_texts_of_few_words_form_no_group(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(WORDS[:40], k=200))) for i in range(4_000)]
    found = linked_documents(spark.createDataFrame(rows, "doc_id long, text string"), size=4, percent=80)
    assert found.where("component_id != doc_id").count() == 0 and found.count() == 4_000


def test_samples_are_those_with_the_smallest_hashes(spark):
    rows = spark.range(50_000).select((F.col("id") % 40_000).alias("id"), F.lit("same").alias("text"))
    expected = [r.id for r in rows.orderBy(F.xxhash64("id")).limit(500).collect()]
    assert [r.id for r in bounded_sample(rows, "id", 500)] == expected
    assert len(bounded_sample(rows, "text", 500)) == 500 and len(bounded_sample(rows.limit(7), "id", 500)) == 7
    assert bounded_sample(rows.limit(0), "id", 500) == []


def test_a_second_delivery_is_checked_against_saved_line_runs(spark, scratch_dir):
    rng, deliveries = random.Random(6), []
    for number in range(5):
        rows = [(i, "\n".join(rng.choices(WORDS[:60 + 40 * number], k=3))) for i in range(40)]
        deliveries.append(spark.createDataFrame(rows, "doc_id long, text string"))
        kept = drop_repeated_lines(deliveries[-1], min_documents=4, batches=2, runs_folder=f"{scratch_dir}/runs")
        found = {row.doc_id: row.text for row in kept.collect()}
        seen = Counter(line for delivery in deliveries for row in delivery.collect() for line in set(row.text.split("\n")))
        assert found == {i: "\n".join(line for line in text.split("\n") if seen[line] < 4) for i, text in rows}


def test_items_are_searched_block_by_block(spark, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(WORDS[10 * i : 10 * i + 10])) for i in range(12)] + [(None, "x"), (50, None)], "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(WORDS[10 * i + 5 : 10 * i + 27]), "a") for i in range(20)] + [(20, None, "a")], "doc_id long, text string, `a.b` string")
    expected = {(i, item) for i in range(20) for item in (i + 1,) if item < 12}
    for size in (20_000, 5):
        monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", size)
        found = decontamination.passages_in(docs, items)
        assert found.columns == ["doc_id", "a.b", "item_id", "edits", "start", "end"]
        assert {(row.doc_id, row.item_id) for row in found.collect()} == expected
        kept = decontamination.without_passages(docs, items)
        assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} == set(range(21)) - {i for i, _ in expected}
