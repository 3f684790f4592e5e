"""The corpus queries over whole tables, column by column, against plain Python."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sortiekit.llm import queries
from sortiekit.llm.licenses import NOTICES
from sortiekit.sources.tables import read_table
from support import data_folder

SPACE = " \t\n\x0b\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALL = [queries.licensed_documents, queries.repeated_lines_dropped, queries.benchmark_leaks, queries.document_shards, queries.packed_documents,
       queries.toxicity_scores, queries.near_duplicate_groups, queries.personal_data_spans, queries.quality_verdicts,
       queries.fill_in_middle_examples, queries.piece_encoded_documents]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder():
    return data_folder("odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {row.doc_id: row.text or "" for row in read_table(spark, folder, "documents").collect()}


def by_id(frame):
    rows = frame.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_lines_of_ten_documents_are_dropped(spark, folder, texts):
    key = lambda line: lower(line.strip(SPACE))
    seen = Counter(k for text in texts.values() for k in {key(line) for line in text.split("\n")})
    expected = {}
    for doc_id, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if not key(line) or seen[key(line)] < 10]
        expected[doc_id] = (doc_id, len(lines), len(lines) - len(kept), sha256("\n".join(kept)))
    assert {i: tuple(row) for i, row in by_id(queries.repeated_lines_dropped(spark, folder)).items()} == expected
    assert sum(row[2] for row in expected.values()) > 100


def test_shards_have_gapless_slots_and_only_a_new_one_takes_rows(spark, folder, texts):
    found, slots = by_id(queries.document_shards(spark, folder)), defaultdict(list)
    assert found.keys() == texts.keys()
    for doc_id, row in found.items():
        raw = texts[doc_id].encode()
        assert (row.size, row.text_crc32, row.law) == (len(raw) + 16, zlib.crc32(raw), "key") and 0 <= row.shard < 40
        assert row.grown_shard in (row.shard, 40)
        slots[row.shard].append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values()) and len(slots) == 40
    assert 0 < sum(row.grown_shard == 40 for row in found.values()) < len(found) / 10


def test_pieces_hold_the_tokens_of_whole_documents(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids = {doc_id: [*e.ids, 0] for doc_id, e in zip(texts, encoded)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in queries.packed_documents(spark, folder).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert pieces.keys() == texts.keys()
    for doc_id, own in pieces.items():
        at = 0
        for number, row in enumerate(sorted(own, key=lambda row: row.piece)):
            part = ids[doc_id][at : at + row.length]
            assert (row.piece, row.start, row.ids_crc32) == (number, at, zlib.crc32(np.array(part, "<u4").tobytes()))
            assert row.length == 2048 or number == 0
            at += row.length
        assert at == len(ids[doc_id]) and len(own) == -(-at // 2048)
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 2048
    assert len(sequences) <= 1.01 * sum(map(len, ids.values())) / 2048 + 1


def test_toxicity_columns_agree_with_one_another(spark, folder, texts):
    found = by_id(queries.toxicity_scores(spark, folder))
    assert found.keys() == texts.keys()
    for doc_id, row in found.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    toxic = {row.doc_id for row in read_table(spark, folder, "labels").where("toxic = 1").collect()} & texts.keys()
    assert np.mean([found[i].score for i in toxic]) > 5 * np.mean([row.score for i, row in found.items() if i not in toxic])


def test_near_duplicate_groups_equal_all_pairs(spark, folder, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = WORD.findall(lower(text))
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {doc_id: doc_id for doc_id in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ordered = sorted((len(own), i) for i, own in sets.items() if own)
    for at, (size, i) in enumerate(ordered):
        for larger, j in ordered[at + 1 :]:
            if 100 * size < 85 * larger:
                break
            both = len(sets[i] & sets[j])
            if 100 * both >= 85 * (size + larger - both):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    found = by_id(queries.near_duplicate_groups(spark, folder))
    assert {i: (row.n_shingles, row.component_id) for i, row in found.items()} == {i: (len(sets[i]), root(i)) for i in texts}
    assert sum(root(i) != i for i in texts) > 20


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data_has_every_match_of_the_patterns(spark, folder, texts):
    found, total = by_id(queries.personal_data_spans(spark, folder)), Counter()
    assert found.keys() == texts.keys()
    for doc_id, row in found.items():
        base = [(kind, *m.span()) for kind, (pattern, valid) in PATTERNS.items() for m in re.finditer(pattern, texts[doc_id]) if valid(m[0])]
        counts = Counter(kind for kind, *_ in base)
        total += counts
        spans = [f"{kind}:{start}:{end}" for kind, start, end in base]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(counts[kind] for kind in PATTERNS)
        assert row.base_sha256 == sha256(",".join(spans)) and set(spans) <= set(row.spans.split(","))
    assert len(total) == 4


def test_quality_measurements_equal_plain_counts(spark, folder, texts):
    found = by_id(queries.quality_verdicts(spark, folder))
    assert found.keys() == texts.keys()
    for doc_id, row in found.items():
        text = texts[doc_id]
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = len({i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        assert tuple(row)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and row.kept)


def test_examples_are_cut_where_the_id_says(spark, folder, texts):
    found = by_id(queries.fill_in_middle_examples(spark, folder))
    assert found.keys() == texts.keys()
    for doc_id, row in found.items():
        text, digest = texts[doc_id], sha256(f"1:{doc_id}")
        h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
        a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            expected = ("plain", None, None, sha256(text))
        elif h4 % 100 < 20:
            expected = ("spm", a, b - a, sha256(f"<S>{suffix}<P>{prefix}<M>{middle}"))
        else:
            expected = ("psm", a, b - a, sha256(f"<P>{prefix}<S>{suffix}<M>{middle}"))
        assert tuple(row)[1:] == (len(text), *expected, sha256(text))


def test_piece_tokens_equal_the_library(spark, folder, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = by_id(queries.piece_encoded_documents(spark, folder))
    assert found.keys() == texts.keys()
    for doc_id, row in found.items():
        ids = model.encode(texts[doc_id])
        assert tuple(row)[1:] == (len(ids), sha256(",".join(map(str, ids))), sha256(model.decode(ids)))


def test_whole_items_and_notices_are_found(spark, folder, texts):
    items = {row.item_id: row.text for row in read_table(spark, folder, "benchmark").dropna().collect()}
    leaks = queries.benchmark_leaks(spark, folder).collect()
    expected = {(i, item) for i, text in texts.items() for item, passage in items.items() if len(passage.split()) >= 5 and passage in text}
    assert expected and expected <= {(row.doc_id, row.item_id) for row in leaks}
    for row in leaks:
        near = abs(len(WORD.findall(texts[row.doc_id][row.start : row.end])) - len(WORD.findall(items[row.item_id])))
        assert near <= row.edits <= len(WORD.findall(items[row.item_id])) / 5
    notices = queries.licensed_documents(spark, folder).collect()
    expected = {(i, name) for i, text in texts.items() for name, notice in NOTICES.items() if notice in text}
    assert expected and expected <= {(row.doc_id, row.license) for row in notices}
    assert all(0.8 <= row.contained <= 1 and 0 <= row.start < row.end <= len(texts[row.doc_id]) for row in notices)


@pytest.mark.parametrize("query", ALL, ids=lambda query: query.__name__)
def test_empty_tables_give_no_rows(spark, folder, query, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, folder, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert query(spark, str(tmp_path)).count() == 0
