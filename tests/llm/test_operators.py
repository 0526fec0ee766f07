"""Operators on small rows that the tests make up, with invented credentials and prose."""

import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from verdant.llm import components, decontaminate, licenses, packing, repetition, secret_scan, sharding, simhash
from verdant.llm.queries import TOKENIZER
from verdant.llm.tokens import TokenizerFile, encoder
from verdant.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, _id string"


def prose(seed, words=60):
    own = random.Random(seed)
    return " ".join("".join(own.choice("abcdefghijklmnop") for _ in range(own.randrange(2, 9))) for _ in range(words))


def test_covering_masks_leave_no_near_pair_apart():
    for radius in (1, 2, 4):
        masks, own = simhash.covering_masks(radius), random.Random(radius)
        for _ in range(3000):
            apart = sum(1 << bit for bit in own.sample(range(64), own.randrange(radius + 1)))
            assert any(not apart & mask for mask in masks)


def test_large_buckets_are_compared_in_blocks(spark):
    own = random.Random(2)
    values = {own.getrandbits(64) for _ in range(5)}
    values |= {v ^ 1 << own.randrange(64) ^ 1 << own.randrange(64) for v in list(values) * 12}
    frame = spark.createDataFrame([(simhash._signed(v),) for v in values], "fingerprint long")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        whole, split = ({tuple(r) for r in components.components(simhash.near_links(frame, 4, most)).collect()} for most in (50_000, 3))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert whole and whole == split


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_named_secrets_follow_constants():
    text = 'base = "Zk39-slwoPQ77x"; other = base\ndb_pwd = other\nthe word: house\napi_version = "2024-01-01-preview"\nclientCredentials: \'aB3dE6gH9jK2\''
    found = secret_scan.find_secrets(text, 0.5)
    assert [text[s.value : s.value_end] for s in found] == ["Zk39-slwoPQ77x", "aB3dE6gH9jK2"]
    assert secret_scan.find_secrets(secret_scan.without_secrets(text, found, "[REDACTED]"), 0.5) == []


def test_secrets_are_redacted_up_to_their_end():
    # Made-up credentials.
    for text, clean in [('password = "Tr0ub4dor&3xyz";', 'password = "[REDACTED]";'), ("token: 'abcdef gh!jk'", "token: '[REDACTED]'"),
                        ("secret=Zk39slwo$PQ77x end", "secret=[REDACTED] end"), ("?token=abcdef123456&page=2", "?token=[REDACTED]&page=2")]:
        assert secret_scan.without_secrets(text, secret_scan.find_secrets(text, 0.5), "[REDACTED]") == clean


def test_secrets_in_typed_declarations():
    # Made-up credentials.
    value = "Zk39-slwoPQ77x"
    for declared in ("API_TOKEN: str = ", "pwd: Optional[str] = ", "const password: string = ", "let pwd: string | null = ", "let token: &str = ", "const PWD: &'static str = ",
                     "apiKey string = ", "var apiKey string = ", "val pwd: String? = ", "char pwd[] = ", "String pwd = ", "pwd := ", "pwd: "):
        text = f'{declared}"{value}"'
        assert value in [text[s.value : s.value_end] for s in secret_scan.find_secrets(text, 0.5)], declared
    assert [s.kind for s in secret_scan.find_secrets("pwd: Zk39slwoPQ77x = ok", 0.5)] == ["named"]


def test_all_ways_to_write_a_literal():
    value = "Zk39slwoPQ77x"  # made up for the test, like the code around it
    for form in ('pwd = b"{}"', "pwd = f'{}'", 'pwd = """{}"""', "pwd = '''{}'''", "pwd = `{}`", 'pwd = @"{}"', 'pwd = ("{}")', '#define DB_PASSWORD "{}"', 'db.setPassword("{}")',
                 "<password>{}</password>", "postgres://user:{}@host/db", 'pwd = os.getenv("X", "{}")', 'pwd = process.env.PWD || "{}"'):
        text = f"{prose(1)}\n{form.format(value)}\n{prose(2)}"
        found = secret_scan.find_secrets(text, 0.5)
        assert [text[s.value : s.value_end] for s in found] == [value], form
        assert secret_scan.without_secrets(text, found, "[REDACTED]") == text.replace(value, "[REDACTED]")
    for text in ('pwd = os.getenv("DATABASE_PWD")', 'pwd = getpass("Enter the passw0rd")', "https://user:password@host", "http://host:8080/a@b"):
        assert not secret_scan.find_secrets(text, 0.5), text


def test_ordinary_secrets_are_found_under_every_telling_name():
    own = random.Random(3)  # the credentials are made up
    for name in [*secret_scan.SENSITIVE, *(f"{q}_key" for q in secret_scan.QUALIFIERS)]:
        for _ in range(20):
            value = "".join(own.sample("abcdefghijkm", 7)) + str(own.randrange(1000, 10_000))
            for text in (f"DB_{name.upper()}={value}", f'{name} = "{value}"', f"my_{name}: '{value}'"):
                assert value in [text[s.value : s.value_end] for s in secret_scan.find_secrets(text, 0.5)], text
    assert secret_scan.find_secrets('pwd = "correcthorsebattery"', 0.5)
    for text in ("pwd = directory", "auth = requests.auth", "signature = own_signature", 'pass = "changeme123"', 'title = "hunter2024x"'):
        assert not secret_scan.find_secrets(text, 0.5), text


def test_notices_are_found_by_their_words(spark):
    notice = licenses.NOTICES["bsd"].replace(",", "\n *")
    rows = [(1, prose(1, 150) + " " + notice + " " + prose(2, 150)), (2, prose(3, 300)), (3, None), (4, " ".join(notice.split()[:12]))]
    found = {r.doc_id: r for r in licenses.license_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].notice_labels == ["bsd"] and found[1].score >= 0.8
    assert all(not found[i].notice_labels and found[i].score == 0 for i in (2, 3, 4))


def test_containment_is_exact():
    """Every block of texts of template words, shuffled and thinned, is compared with every template."""
    own, half = random.Random(4), licenses.HALF_BLOCK
    templates = [t for t in licenses.templates_of(licenses.NOTICES) if t.half == half]
    texts = []
    for template in templates:
        words = sorted(template.words)
        kept = own.sample(words, max(1, round(len(words) * own.choice([0.7, 0.8, 0.85, 0.9]))))
        texts.append(b" ".join([*prose(own.random(), own.randrange(150)).encode().split(), *kept]).decode())
    words = licenses.words_of(pa.array([*texts, "", licenses.NOTICES["mit"], licenses.NOTICES["gpl"]]))
    counts = dict(zip(words.distinct.to_pylist(), np.bincount(words.codes).tolist(), strict=True))
    notices = licenses.ranked_notices(templates, {w: counts.get(w, 0) for t in templates for w in t.words}, 0.8)
    found = {(match.text, match.label) for group in notices for match in licenses.contained(words, group)}
    spelt, expected = words.distinct.take(pa.array(words.codes)).to_pylist(), set()
    for text, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
        for first in range(a, b, half):
            block = set(spelt[first : min(b, first + 2 * half)])
            expected |= {(text, t.label) for t in templates if 5 * len(block & t.words) >= 4 * len(t.words)}
    assert len(expected) > 50 and found == expected


def test_later_paragraphs_and_whole_licenses_are_found(spark):
    paragraphs = {"mit": "THE SOFTWARE IS PROVIDED", "bsd": "THIS SOFTWARE IS PROVIDED BY", "zlib": "Permission is granted", "unlicense": "In jurisdictions", "apache": "   7. Disclaimer"}
    rows = []
    for label, start in paragraphs.items():
        own = licenses.NOTICES[label]
        later = own[own.index(start) :].split("\n\n")[0]
        rows += [(label, f"{prose(1, 130)} {later} {prose(2, 150)}"), (label, own)]
    found = licenses.license_labels(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == 10 and all(r.notice_labels == [r.doc_id] for r in found), [(r.doc_id, r.notice_labels) for r in found]
    long = " ".join(f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(450))
    assert licenses.license_labels(spark.createDataFrame([(1, f"{prose(3, 350)} {long}")], "doc_id long, text string"), notices={"own": long}).first().notice_labels == ["own"]


def test_long_texts_may_repeat_a_notice(spark):
    notice = prose(70, 101)
    rows = [(words, f"{notice} {' '.join(f'w{i}' for i in range(words))} {notice}") for words in (2000, 9000, 20_000)]
    rows.append((30_000, f"{prose(71, 400)} {' '.join(f'w{i}' for i in range(30_000))} {prose(71, 400)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in repetition.keep_good(docs).collect()] == [20_000]
    assert [r.doc_id for r in repetition.quality_rules(docs).filter("kept").collect()] == [20_000]


def test_new_shards_only_take_slots_from_fuller_ones(spark, tmp_path):
    own = random.Random(5)
    sizes = {slot: own.randrange(1, 1000) for slot in range(400)}
    first = sharding.new_map(sizes, 7, 400)
    second = sharding.rebalanced(first, sizes, 8)
    moved = [(a[2], b[2]) for a, b in zip(first, second, strict=True) if a[2] != b[2]]
    assert moved and {new for _, new in moved} == {7}
    load = np.bincount([r[2] for r in second], [r[3] for r in second])
    assert load.max() / load.mean() < 1.05
    for rows in (first, second):
        sharding.store_map(spark, rows, str(tmp_path / "map"))
    assert sharding.load_map(spark, str(tmp_path / "map")) == second and sharding.load_map(spark, str(tmp_path / "map"), 1) == first


def test_filters_on_odd_rows(spark):
    passage = prose(50, 30)
    benchmark = spark.createDataFrame([(1, passage), (2, None), (None, "")], "item_id long, text string")
    text, leaked = prose(1), prose(2) + " " + passage + "\n" + prose(3)
    rows = [(1, text), (2, text), (2, text), (3, text + " end"), (None, prose(7)), (None, prose(8)), (4, None), (5, ""), (6, "x " * 500), (7, leaked), (8, f"{prose(9)} token = abcdef123456 {prose(10)}")]
    docs = spark.createDataFrame([(i, t, "en", None, None if t is None else len(t), "clash", "clash") for i, t in rows], DOCS)
    good = {(r.doc_id, r.text) for r in repetition.keep_good(docs).collect()}
    assert good == {(i, t) for i, t in rows if i not in (4, 5, 6)}
    once = simhash.drop_near_duplicates(docs)
    assert once.columns == docs.columns and {r._id for r in once.collect()} == {"clash"}
    assert sorted((r.doc_id or -1 for r in once.collect())) == [-1, -1, 1, 4, 6, 7, 8]
    clean = {r.doc_id: r for r in decontaminate.remove_benchmark(docs, benchmark).filter("doc_id > 2").collect()}
    assert clean[7].text == prose(2) + " " + "\n" + prose(3) and clean[7].n_chars == len(clean[7].text) and clean[8].text == rows[-1][1]
    assert decontaminate.benchmark_overlap(docs, benchmark).filter("size(hits) > 0").count() == 1
    redacted = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).filter("doc_id > 2").collect()}
    assert redacted[8] == f"{prose(9)} token = [REDACTED] {prose(10)}" and redacted[7] == leaked and redacted[4] is None
    empty = docs.filter("false")
    for frame in (repetition.keep_good(empty), simhash.drop_near_duplicates(empty), decontaminate.remove_benchmark(empty, benchmark.filter("false")),
                  secret_scan.redact_secrets(empty), packing.pack(empty, TokenizerFile.read(TOKENIZER))):
        assert frame.count() == 0


def test_benchmarks_in_blocks_find_the_same(spark, data_dir, monkeypatch):
    docs, benchmark = (read_table(spark, f"{data_dir}/sf0.001", name) for name in ("documents", "benchmark"))
    whole = sorted(map(repr, decontaminate.benchmark_overlap(docs, benchmark).collect()))
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 4000)
    assert sorted(map(repr, decontaminate.benchmark_overlap(docs, benchmark).collect())) == whole


def test_copies_of_a_benchmark_item_are_collected_once(spark):
    items = spark.createDataFrame([(1, prose(60))] * 500 + [(2, prose(61))], "item_id long, text string")
    assert sorted(name for names, _ in decontaminate.benchmark_blocks(items, "item_id", "text") for name in names) == ["1", "2"]


def test_pipeline_keeps_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    packed = corpus_pipeline.run(spark, folder)
    docs = read_table(spark, folder, "documents")
    assert packed.select("doc_id").distinct().count() >= 0.7 * docs.count()
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").isEmpty()
    assert packed.filter("size(ids) != length").isEmpty()


def test_packed_pieces_hold_the_tokens_of_their_texts(spark):
    file = TokenizerFile.read(TOKENIZER)
    texts = {1: prose(1, 90), 2: "", 3: None, 4: prose(2, 5)}
    packed = packing.pack(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), file, capacity=64).collect()
    for id, text in texts.items():
        pieces = sorted((r.piece, r.ids) for r in packed if r.doc_id == id)
        assert [i for _, ids in pieces for i in ids] == [*encoder(file).plain.encode(text or "", add_special_tokens=False).ids, 0]
