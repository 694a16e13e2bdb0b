"""The text operators against brute-force answers on small tables that these tests make up."""

from __future__ import annotations

import hashlib
import random
import re
from datetime import UTC, datetime

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from feedkeeper.llm import archive, components, decontaminate, language, mixing, repeats, simhash, spot_signatures, surrogates
from feedkeeper.llm import token_counts, url_rules
from feedkeeper.llm.components import connected_components
from feedkeeper.sinks.store import written

WORDS = "the of and river stone cloud amber field night paper glass morning harbour copper valley".split()


def _texts(seed: int = 1, n: int = 60) -> list[tuple[int | None, str | None]]:
    """Made-up texts that share passages, with copies, runs of one word, odd spaces, NULLs and empty texts."""
    rnd = random.Random(seed)
    passages = [" ".join(rnd.choices(WORDS, k=40)) for _ in range(4)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(n):
        parts = [" ".join(rnd.choices(WORDS, k=rnd.randint(0, 60))), rnd.choice([*passages, "", "ha " * 30])]
        rnd.shuffle(parts)
        rows.append((i, rnd.choice([" ", "\n", "\t ", " "]).join(parts)))
    return [*rows, (n, None), (n + 1, ""), (n + 2, " \n"), (n + 3, rows[3][1]), (5, rows[5][1])]


def _table(spark, rows, schema="doc_id long, text string"):
    """With other columns, whose names the operators also use inside."""
    return spark.createDataFrame(rows, schema).withColumns(
        {"words": F.lit("x"), "size": F.lit(None).cast("int"), "bits": F.lit(1), "n_words": F.lit(7)}).repartition(5)


def _empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.mark.parametrize("window", [3, 20])
def test_repeats_equal_brute_force(spark, window):
    rows = _texts()
    split = {i: (text or "").encode().split() for i, text in rows}
    first = {}
    for i in sorted(split):
        for at in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][at:at + window]), (i, at))
    expected = []
    for i, _ in rows:
        words = split[i]
        gone = {k for at in range(len(words) - window + 1) if first[tuple(words[at:at + window])] != (i, at)
                for k in range(at, at + window)}
        expected.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    got = repeats.remove_repeats(_table(spark, rows), window).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert repeats.remove_repeats(_empty(spark)).count() == 0
    assert repeats.remove_repeats(_table(spark, [(None, "a b"), (None, None)])).count() == 2


def test_repeats_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 500)
    rows = _texts(2)
    small = {tuple(r) for r in repeats.remove_repeats(_table(spark, rows)).collect()}
    monkeypatch.undo()
    assert small == {tuple(r) for r in repeats.remove_repeats(_table(spark, rows)).collect()}


def test_leaks_equal_brute_force(spark):
    rows = _texts(3)
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [("a", rows[0][1]), ("b", "Amber FIELD"), ("c", None), ("d", "..."), ("e", "zebra"), (None, "night paper glass"),
             ("b", "copper valley the of"), ("f", rows[8][1])]
    expected = set()
    for i, text in rows:
        words, hit, found = word.findall((text or "").lower()), set(), set()
        for item, passage in items:
            parts = word.findall((passage or "").lower())
            for start in range(max(len(parts) - 10, 0) + 1 if parts else 0):
                part = parts[start:start + 10]
                for at in range(len(words) - len(part) + 1):
                    if words[at:at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        found |= {item} - {None}
        expected.add((i, len(words), len(hit), tuple(sorted(found))))
    table = spark.createDataFrame(items, "item_id string, text string")
    got = decontaminate.find_leaks(_table(spark, rows), table).collect()
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got} == expected
    assert decontaminate.find_leaks(_empty(spark), table).count() == 0
    assert {r.n_hit for r in decontaminate.find_leaks(_table(spark, rows), table.limit(0)).collect()} == {0}


def test_golay_keys_meet_for_all_near_fingerprints(spark):
    rnd = random.Random(4)
    base = [rnd.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << k for k in rnd.sample(range(64), n)) for b in base for n in (1, 2, 3, 4)]
    prints = sorted(set(base + near + [0, 2**64 - 1]))
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    links = simhash.near_fingerprints(spark.createDataFrame(signed, "bits long")).distinct().collect()
    got = {frozenset((a % 2**64, b % 2**64)) for a, b in links}
    assert got == {frozenset((a, b)) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}


def test_links_are_never_broadcast(spark):
    prints = written(spark.range(100).withColumnRenamed("id", "bits"), "bits")
    links = written(simhash.near_fingerprints(prints), "links")
    for found in (simhash.near_fingerprints(prints), components._tie_larger(links), components._tie_smaller(links)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates(spark):
    rows = _texts(5)
    got = simhash.near_duplicates(_table(spark, [*rows, (None, "alone here"), (None, None)])).collect()
    assert len(got) == len(rows) + 2
    by_id = {r.doc_id: r for r in got if r.doc_id is not None}
    assert by_id[63].component_id == by_id[3].component_id
    assert {by_id[i].fingerprint for i in (60, 61, 62)} == {"0" * 16} and by_id[61].component_id == 60
    assert int(simhash.near_duplicates(_table(spark, [(1, "Two\twords")])).first().fingerprint, 16) == (
        xxhash.xxh64_intdigest(b"two words", 42))
    assert simhash.near_duplicates(_empty(spark)).count() == 0


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    texts = [f"{w} " * 3 + " ".join(random.Random(w).choices(WORDS, k=30)) for w in "abcdefg"]
    a, b, c, d, e, f, g = texts
    rows = [(1, a), (2, b), (2, a), (2, c), (None, d), (None, d), (None, e), (None, b), (3, f), (4, f.upper()), (5, g), (5, g)]
    out = corpus_pipeline.keep_one_of_near_duplicates(spark, _table(spark, rows), "")
    assert out.columns == _table(spark, rows).columns
    assert sorted((r.doc_id or 0, r.text) for r in out.collect()) == sorted([(1, a), (2, b), (2, c), (0, d), (0, e), (3, f), (5, g)])


def test_a_leak_takes_no_other_document_along(spark, scratch):
    leak = " ".join(WORDS)
    spark.createDataFrame([("x", leak)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, leak), (None, "amber"), (1, f"so {leak}"), (1, "river"), (2, None)]
    out = corpus_pipeline.drop_contaminated(spark, _table(spark, rows), scratch)
    assert {r.text for r in out.collect()} == {"amber", "river", None}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == dict.fromkeys(range(1, 41), 1) | dict.fromkeys(range(100, 160), 100) | {200: 200, 201: 200}


def _library_count(path: str, text: str) -> int:
    if path.endswith(".model"):
        return len(sentencepiece.SentencePieceProcessor(model_file=path).encode(text))
    return len(Tokenizer.from_file(path).encode(text, add_special_tokens=False))


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, scratch, tokenizers_dir, file):
    rows = [*_texts(6, 12), (90, "don't  stop\n\n now <|endoftext|> or　never \x1c x"), (91, " lead"), (92, "  two  ")]
    path = f"{tokenizers_dir}/{file}"
    expected = {(i, t): (i, len((t or "").encode()), _library_count(path, t or "")) for i, t in rows}
    for part in (rows[:9], rows):  # the second run finds the first one's texts in the cache
        got = token_counts.count_tokens(_table(spark, part), path, f"{scratch}/cache").collect()
        assert sorted(map(tuple, got)) == sorted(expected[r] for r in part)
    cached = spark.read.parquet(f"{scratch}/cache")
    assert cached.count() == len({t or "" for _, t in rows})


def test_languages_and_odd_texts(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 1
    model = language.train(documents.where(~held_out))
    found = language.identify(documents.where(held_out), model).join(documents, "doc_id")
    assert found.where("lang_pred = lang").count() > 0.97 * found.count()
    odd = _table(spark, [(1, None), (2, ""), (3, "12 3.4 !"), (4, "你好"), (None, "the")])
    by_id = {r.doc_id: r for r in language.identify(odd, model).collect()}
    assert {i for i, r in by_id.items() if r.lang_pred == "und"} == {1, 2, 3}
    assert all(0 <= r.score <= 1 for r in by_id.values())
    none = language.train(documents.limit(0))
    assert language.identify(odd, none).select("lang_pred").distinct().first()[0] == "und"


def test_language_sample_is_bounded_for_any_ids(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(language, "_machine", lambda x, *_: sizes.append(len(x)))
    rows = [(None, f"river {i}", "en") for i in range(2000)] + [(7, f"fluss {i}", "de") for i in range(2000)]
    rows += [(8, "stone", "en")] * 2000 + [(9, "een", "nl")] * 50
    language.train(_table(spark, rows, "doc_id long, text string, lang string"), per_language=100)
    assert sizes and all(120 < n < 280 for n in sizes)


def test_documents_stay_where_no_language_is_known(spark):
    rows = [(1, "the river", None), (2, "река", None), (3, None, None), (4, "12 3.4 !", None), (None, "", None)]
    table = _table(spark, rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_identified(spark, table, "").collect()} == {1, 2}


def test_flow_repeats_as_little_as_possible():
    assert mixing.route({(0,): 100, (0, 1): 50, (1,): 10}, [120, 80]) == {(0,): 100, (0, 1): 90, (1,): 10}
    assert mixing.route({(0,): 10}, [100]) == {(0,): 30}
    assert mixing.route({(): 5, (0,): 0}, [1]) == {(): 0, (0,): 0}
    assert mixing.capped_targets({"a": 10, "b": 100, None: 100}, {"a": 1, "b": 2, None: 3}, 210) == {
        "a": 30, "b": 72, None: 108}


def test_mix_meets_quotas_and_repeats_itself(spark):
    rnd = random.Random(8)
    rows = [(i, rnd.choice([["a"], ["b"], ["a", "b"], [None], None, []]), rnd.choice([None, 0, *range(1, 90)])) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, sources array<string>, size int")
    quotas = {"a": 3000, "b": 2500, None: 700}
    first, again = (sorted((r.doc_id, r.taken) for r in mixing.mix_sources(t, quotas, seed=3).collect())
                    for t in (table, table.repartition(7)))
    assert first == again
    taken = dict(first)
    assert all(0 <= taken[i] <= 3 * (n or 0) for i, _, n in rows)
    assert all(taken[i] == 0 for i, s, _ in rows if not s)
    assert abs(sum(taken.values()) - 6200) <= 3 and abs(sum(taken[i] for i, s, _ in rows if s == [None]) - 700) <= 1
    assert mixing.mix_sources(table.limit(0), quotas).count() == 0


def test_archives_round_trip(spark, scratch):
    page = "<p>" + "made-up page " * 100
    rows = [(1, "http://a/ b\r\nc", page), (2, None, page), (3, "http://c", None), (4, "http://d", "x"), (5, "http://e", "x"),
            (6, "http://f", page + "ü\r\n\r\n"), *((i, f"http://g/{i}", f"{i} {page}") for i in range(7, 40))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {int(r.page_id): r for r in archive.archive_pages(pages, f"{scratch}/warc", datetime.now(UTC)).collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert got[i].record_type == ("revisit" if i == 1 else "response") and got[i].refers_to == ("2" if i == 1 else None)
        assert got[i].payload == (None if i == 1 else data)
    assert archive.archive_pages(pages.limit(0), f"{scratch}/none", datetime.now(UTC)).count() == 0


def test_pages_without_an_id_come_back_without_one(spark, scratch):
    page = "<html>" + "long page " * 200
    pages = spark.createDataFrame([(None, "a", page), (5, "b", page), (5, "c", page), (4, "d", page), (None, "e", None)],
                                  "page_id long, url string, html string")
    got = archive.archive_pages(pages, f"{scratch}/warc", datetime.now(UTC), archive_bytes=2000).collect()
    assert {(r.url, r.page_id, r.record_type, r.refers_to) for r in got} == {
        ("a", None, "revisit", "5"), ("b", "5", "response", None), ("c", "5", "response", None), ("d", "4", "revisit", "5"),
        ("e", None, "response", None)}
    nameless = pages.where("page_id IS NULL")
    assert {r.record_type for r in archive.archive_pages(nameless, f"{scratch}/nameless", datetime.now(UTC)).collect()} == {"response"}


def test_signatures(spark):
    rows = _texts(9)
    classes, pairs = spot_signatures.near_pairs(_table(spark, rows), 0.3)
    sets = {r.doc_id: set(r.signatures) for r in spot_signatures.with_signatures(_table(spark, rows)).collect()}
    of = dict(map(tuple, classes.distinct().collect()))
    assert of == {i: min(k for k in sets if sets[k] == s) for i, s in sets.items()}
    leaders = sorted(set(of.values()))
    expected = {(a, b) for a in leaders for b in leaders if a < b and sets[a] | sets[b]
                and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.3}
    assert {(r.a, r.b) for r in pairs.collect()} == expected and expected
    assert spot_signatures.near_pairs(_empty(spark))[1].count() == 0


def test_signatures_in_languages_without_listed_words(spark):
    rnd = random.Random(3)
    words = ["".join(rnd.choices("абвгдежзиклмнопрст", k=rnd.randint(2, 8))) for _ in range(300)]
    text = " ".join(words)
    rows = [(1, text), (2, "другое " + text), (3, " ".join(words[:2] + words[:1:-1]))]
    sets = {r.doc_id: set(r.signatures) for r in spot_signatures.with_signatures(_table(spark, rows)).collect()}
    assert len(sets[1]) > 20
    assert len(sets[1] & sets[2]) / len(sets[1] | sets[2]) > 0.9 and len(sets[1] & sets[3]) / len(sets[1] | sets[3]) < 0.1


def test_surrogates_keep_kind_identity_and_clean_texts(spark):
    # Made-up personal data.
    rows = [(1, "Mail ann.lee12@mail.example.com, +1 (319) 555-5132 4425414259157784."), (2, "ann.lee12@mail.example.com 55.63.178.142"),
            (3, "Mr. John Smith saw Mrs. Ana López and г-жа Иванова"), (4, "password=7602ad27cf55"), (5, None), (6, ""), (7, "pi is 3.14, 12 a.m."),
            (7, "pi is 3.14, 12 a.m.")]
    table = _table(spark, rows)
    out = surrogates.replace_personal_data(table, "key")
    assert out.columns == table.columns
    got = {r.doc_id: r.text for r in out.collect()}
    assert out.count() == len(rows) and (got[5], got[6], got[7]) == (None, "", rows[-1][1])
    mail = re.search(r"[a-z]{3}\.[a-z]{3}\d\d@\w+\.example", got[1])[0]
    assert mail in got[2] and "ann.lee12" not in got[1] + got[2]
    assert re.fullmatch(r"Mail \S+, \+1 \(\d{3}\) \d{3}-\d{4} 4\d{15}\.", got[1]) and "4425414259157784" not in got[1]
    assert re.fullmatch(r"Mr\. \w+o \w+o saw Mrs\. \w+a \w+a and г-жа [А-я]+ова", got[3]) and "Smith" not in got[3]
    assert re.fullmatch(r"password=[0-9a-z]{12}", got[4]) and "7602ad27cf55" not in got[4]
    assert surrogates.replace_personal_data(table.limit(0), "key").count() == 0


def test_surrogates_stay_distinct(spark):
    few = spark.createDataFrame([(f"password=made{a}{b}{c}up",) for a in "01" for b in "0123456789" for c in "0123456789"], "entity string")
    clashing = few.unionByName(spark.createDataFrame([(f"Mr. {chr(65 + i)}{chr(97 + j)}x",) for i in range(26) for j in range(26)], "entity string"))
    got = surrogates.surrogates(clashing, "key").collect()
    assert len({r.surrogate for r in got}) == len(got) == clashing.count()
    assert not {r.surrogate for r in got} & {r.entity for r in got}


def test_secrets_without_ascii_letters_get_surrogates(spark):
    # Made-up secrets; the last ten leave no free value of their own format.
    entities = ["password: ********", "Password: ********", "password=секретик", *(f"pwd=*****{i}" for i in range(10))]
    got = dict(map(tuple, surrogates.surrogates(spark.createDataFrame([(e,) for e in entities], "entity string"), "key").collect()))
    assert len(set(got.values())) == len(entities) and not set(got.values()) & set(entities)
    assert re.fullmatch(r"password: [0-9a-f]{8,}", got["password: ********"])
    assert re.fullmatch(r"password=[a-z]{8}", got["password=секретик"])


def test_secrets_in_settings_and_json(spark):
    # Made-up secrets.
    texts = ["password     =     hunter2222", '{"password": "hunter2222"}', "secret_key=hunter2222", "api-key: hunter2222",
             "'client-secret-v2' : 'hunter2222'", "token:\n hunter2222", "DB_PASSWORD=hunter2222"]
    out = surrogates.replace_personal_data(_table(spark, list(enumerate(texts))), "key")
    for i, text in ((r.doc_id, r.text) for r in out.collect()):
        assert re.fullmatch(re.escape(texts[i]).replace("hunter2222", r"[a-z]{6}\d{4}"), text) and text != texts[i]


def test_secrets_behind_long_keys(spark):
    # Made-up secrets; the chain of keywords has no sign after it.
    texts = ["db_password_" + "of_the_old_system_" * 9 + "=hunter2222", "token-" * 100_000 + " end, token=hunter2222"]
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(_table(spark, list(enumerate(texts))), "key").collect()}
    for i, text in enumerate(texts):
        assert "hunter2222" not in got[i] and got[i][:-10] == text[:-10]


def test_short_addresses_are_told_apart_within_ten_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(surrogates, "written", lambda df, name: (rounds.append(name), written(df, name))[1])
    letters = "abcdefghijklmnopqrstuvwxyz"
    every = [(f"{a}{b}@made-up.example",) for a in letters for b in letters]
    got = surrogates.surrogates(spark.createDataFrame(every, "entity string"), "key").collect()
    assert len({r.surrogate for r in got}) == len(every) and len(rounds) <= 10


def test_one_entity_in_several_forms_has_one_surrogate(spark, monkeypatch):
    # Made-up personal data.
    tables = []
    monkeypatch.setattr(surrogates, "written", lambda df, name: (tables.append(written(df, name)), tables[-1])[1])
    text = ("Mr. John Smith|Mr Smith's|Mrs. Smith|+1 (319) 555-5132|319.555.5132|4425414259157784|4425 4142 5915 7784|Ann@Made.example|ann@made.example")
    out = surrogates.replace_personal_data(_table(spark, [(1, text)]), "key").collect()[0].text
    john, his, hers, phone, same_phone, card, same_card, mail, same_mail = out.split("|")
    surname = john.split()[2]
    assert his == f"Mr {surname}'s" and hers == f"Mrs. {surname[:-1]}a" and surname != john.split()[1]
    digits = [re.sub(r"\D", "", x) for x in (phone, same_phone, card, same_card)]
    assert digits[0] == "1" + digits[1] and digits[2] == digits[3] and mail == same_mail
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", phone) and re.fullmatch(r"4\d{3}( \d{4}){3}", same_card)
    stored = str([t.collect() for t in tables])
    assert not any(x in stored for x in ("Smith", "John", "5132", "7784", "ann@", "made.example"))


def test_url_rules(spark):
    urls = {"http://a.example.com/en/1": ("example.com/en/", "block"), "http://WWW.example.com/en/1?x": ("www.example.com/en/", "allow"),
            "http://x.net/es/1#y": ("net/es/", "block"), "http://other.com": (None, None), "http://other.com/": ("com/", "allow"),
            "nothing": (None, None), None: (None, None), "http://myexample.com/en/": ("com/", "allow")}
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r for r in url_rules.with_rule(url_rules.with_host_and_path(pages), rules).collect()}
    assert {u: (r.rule, r.rule_verdict) for u, r in got.items()} == urls
    assert (got["http://WWW.example.com/en/1?x"].host, got["http://WWW.example.com/en/1?x"].path) == ("www.example.com", "/en/1")
    more = spark.createDataFrame([(f"http://s{i}.net/es/{i}",) for i in range(50)] + [("http://s.org/es/77",), ("http://t.org/",)], "url string")
    verdicts = {r.url: r.verdict for r in url_rules.filter_urls(more, rules).collect()}
    assert verdicts["http://s.org/es/77"] == "block" and verdicts["http://t.org/"] == "allow"
    assert url_rules.filter_urls(more.limit(0), rules).count() == 0


def test_texts_of_numerals_have_no_language(spark):
    rows = [(i, "the river and the stone" if i % 2 else "der Fluss und der Stein", "en" if i % 2 else "de") for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, "½ 12"), (2, "² Ⅷ ③ _"), (3, ""), (4, None), (5, "½ der")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify(odd, language.train(documents)).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "und", 5: "de"}
