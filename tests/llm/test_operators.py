"""Each operator against a plain version, on small rows with nulls, empties, repeats and clashing names.

All texts, credentials and addresses are made up for the tests.
"""

import math
import random
import re
import time
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlake.llm import embedding_links, language, mixing, packing, pii, quality, secrets, shingle_join, token_files, token_spans
from barlake.llm.text_spans import find_spans
from barlake.llm.tokens import BYTE_FILE, WORD_FILE, ByteEncoder, WordEncoder, encode_whole, tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, _row int, kept string"
ODD_TEXTS = [
    None, "", " \n\t", "a", "Don't  stop\r\nit's", "a\n\nb", "x \xa0 y\x1cz", "日本語 text", "É ́a İ", "<|endoftext|> a <|endoftext|>b",
    "word, word. Word", "W" * 5000, "a b c d e f g h " * 300, " lead", "trail \n",
]


def table(spark, texts, sources=("s",)):
    return spark.createDataFrame([(k, t, sources[k % len(sources)], k, "x") for k, t in enumerate(texts)], DOCS)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.mark.parametrize(("name", "encoder"), [(WORD_FILE, WordEncoder), (BYTE_FILE, ByteEncoder)])
def test_encoders_match_the_library(name, encoder):
    path = tokenizer_path(name)
    ours, library = encoder(path), Tokenizer.from_file(path)
    for text in ODD_TEXTS:
        assert ours.encode(text) == encode_whole(library, text or "")


@pytest.mark.parametrize("high", [1, 2, 300, 50_000, 2**32 - 1])
def test_blocks_round_trip(high):
    rng = np.random.default_rng(high)
    for n in (1, 4095, 4096, 9000):
        ids = rng.integers(0, high, n, dtype=np.uint32)
        ids[rng.random(n) < 0.01] = 2**32 - 1
        data, starts = token_files.pack_ids(ids)
        assert (np.concatenate([token_files.unpack_block(data, at) for at in starts]) == ids).all()


def test_token_files_round_trip(spark, work_dir):
    path, library = tokenizer_path(WORD_FILE), Tokenizer.from_file(tokenizer_path(WORD_FILE))
    token_files.write_token_files(table(spark, ODD_TEXTS).repartition(3), f"{work_dir}/ids", path)
    at = 0
    for row, text in zip(token_files.read_token_files(spark, f"{work_dir}/ids").orderBy("doc_id").collect(), ODD_TEXTS, strict=True):
        assert bytes(row.ids) == encode_whole(library, text or "") + b"\2\0\0\0"
        assert (row.start, row.n_tokens) == (at, len(row.ids) // 4)
        at += row.n_tokens


def test_packing_places_every_id_once_without_padding(spark):
    library = Tokenizer.from_file(tokenizer_path(BYTE_FILE))
    texts = ODD_TEXTS + [prose(random.Random(k), 30 * k) for k in range(40)]
    rows = packing.pack_documents(table(spark, texts).coalesce(2), tokenizer_path(BYTE_FILE), max_segments=8).collect()
    for k, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        assert b"".join(bytes(p.ids) for p in pieces) == encode_whole(library, text or "") + b"\1\0\0\0"
    for sequence in {r.sequence_id for r in rows}:
        pieces = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        size = sum(p.length for p in pieces)
        assert len(pieces) <= 8 and size <= 2048 and size & (size - 1) == 0
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]


def test_prompts_bear_no_loss(spark):
    rows = spark.createDataFrame([(k, "question " * 50, "answer " * 50) for k in range(30)], "doc_id long, ask string, text string")
    packed = packing.pack_documents(rows.coalesce(1), tokenizer_path(BYTE_FILE), prompt="ask", max_loss_tokens=256)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] > 256


def test_section_tokens_add_up(spark):
    library = Tokenizer.from_file(tokenizer_path(BYTE_FILE))
    counts = token_spans.section_tokens(table(spark, ODD_TEXTS), tokenizer_path(BYTE_FILE), fields=("source", "text"))
    totals = {r.doc_id: r.n for r in counts.groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()}
    assert totals == {k: len(encode_whole(library, "s\n" + (t or ""))) // 4 for k, t in enumerate(ODD_TEXTS)}


def test_crossing_token_goes_to_the_larger_part():
    assert token_spans.attribute_tokens(np.array([3, 6, 10]), np.array([0, 5, 10])).tolist() == [2, 1]
    assert token_spans.attribute_tokens(np.array([4, 6]), np.array([0, 5, 6])).tolist() == [2, 0]


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "TILE", 16)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((20, 24))
    vectors = [base[k % 20] + rng.standard_normal(24) * 0.12 * (k % 3) for k in range(200)]
    rows = [(k, [float(x) for x in v], str(k % 2)) for k, v in enumerate(vectors)]
    rows += [(200, None, "0"), (201, [0.0] * 24, "0"), (202, [float("nan")] * 24, "0"), (203, rows[0][1], None), (204, [], "0"), (205, [1.0], "1")]
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    linked = (unit @ unit.T >= 0.98) & (np.arange(200)[:, None] % 2 == np.arange(200) % 2)
    root = np.arange(200)
    for _ in range(200):
        root = np.array([root[linked[k]].min() for k in range(200)])
    found = {r.vec_id: r for r in embedding_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()}
    assert [found[k].n_links for k in range(200)] == (linked.sum(axis=1) - 1).tolist()
    assert [found[k].component_id for k in range(200)] == root.tolist()
    assert all((found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True) for k in range(200, 206))


def test_document_links_match_brute_force(spark):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, "two words", "TWO\twords"]
    for size in (12, 60, 200):
        for _ in range(4):
            words = prose(rng, size).split()
            for edits in (0, 0, 1, 2, 4, 8):
                copy = list(words)
                for _ in range(edits * size // 60):
                    copy[rng.randrange(size)] = "edit" + str(rng.random())
                texts.append(" ".join(copy))
    for k in range(5):
        words = [f"w{k}n{i}" for i in range(16)]
        texts += [" ".join(w) for w in (words[1:] + ["y", "z"], words + ["y", "z", "w"], words + ["y", "z"], *[words + ["x"]] * 12)]
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in range(8):
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 80 * len(one | other):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.link_documents(table(spark, texts)).collect()}
    assert found == {k: (len(s), root[k]) for k, s in enumerate(sets)}


def test_language_of_unseen_text(spark):
    words = {"en": "the of and with from house water light people", "de": "der und nicht haus wasser licht menschen über", "fr": "le et avec maison eau lumière gens être"}
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choices(words[lang].split(), k=12)), lang) for k, lang in enumerate(list(words) * 20)]
    docs = spark.createDataFrame([*rows, (60, None, "en"), (61, "12 !", "en"), (62, "Wasser und Licht", None)], "doc_id long, text string, lang string")
    model = language.learn(docs.where("doc_id >= 30"), tokenizer_path(language.PIECE_FILE))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows[:30]) and found[62].lang_pred == "de"
    assert found[60].lang_pred == found[61].lang_pred == language.UNKNOWN
    assert all(0 <= r.score <= 1 for r in found.values())


def test_forward_pass_sums_all_segmentations():
    logs = {piece: [float(np.log(p))] for piece, p in {"▁": 0.1, "a": 0.2, "b": 0.3, "▁a": 0.4, "ab": 0.5, "": 0.001}.items()}
    scorer = language.Scorer((["x"], [0.0], logs))
    expected = 0.1 * 0.2 * 0.3 + 0.4 * 0.3 + 0.1 * 0.5
    assert np.allclose(np.exp(scorer.words(["ab", "az"])), [[expected], [(0.1 * 0.2 + 0.4) * 0.001]])


def test_mix_meets_its_targets(spark):
    texts = [None, "", *(prose(random.Random(k), 5 + k % 40) for k in range(400))]
    rows = mixing.mix(table(spark, texts, sources=("a", None, "b", "c", "a"))).collect()
    again = mixing.mix(table(spark, texts, sources=("a", None, "b", "c", "a")).repartition(5)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert abs(sum(targets.values()) - total) < 1e-6
    for source, target in targets.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 1
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)


def test_secrets_and_ownership(spark):
    shared, own, copied = "aB3" * 12, "Zx9" * 12, "Qr5" * 12
    texts = [
        None, "", 'password = "abcdef1" token: pass', "AKIA" + "Q7" * 9, "x " + "0a" * 14, "🙂 secret=" + "0b" * 14,
        f"key {shared}", f"key {shared}", f"key {own}", "token:token:abcdefgh", "password=short " * 2,
        *(f"key {copied} {k}" for k in range(20)), *["key " + "Lm7" * 12] * 20,
    ]
    found = secrets.find_secrets(table(spark, texts, sources=tuple("abcdefghijk")))
    listed = {r.doc_id: r.s for r in found.select("doc_id", secrets.listed(F.col("secrets")).alias("s")).collect()}
    assert listed == {
        0: "", 1: "", 2: "assign:0:19", 3: "access:0:22", 4: "hex:2:30", 5: "assign:2:37,hex:9:37", 6: "mixed:4:40", 7: "mixed:4:40",
        8: "mixed:4:40", 9: "", 10: "", **dict.fromkeys(range(11, 31), ""), **dict.fromkeys(range(31, 51), "mixed:4:40"),
    }
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(found).collect()}
    assert masked[5] == "🙂 [SECRET]" and masked[6] == masked[7] == "key [SECRET]" and masked[11] == texts[11] and masked[0] is None


def test_surrogates_are_distinct_and_keep_their_form(spark):
    texts = [None, "", "call +1 (017) 555-7713 or Ann.Lee@mail.example.com", "ann.lee@mail.example.com 4845168114407329", "Frau Schmidt met Mr John Brown at 10.20.30.40"]
    texts += [f"from {a}.{b}.7.9" for a in range(1, 20) for b in range(20)]
    found = {r.doc_id: r for r in pii.replace_personal_data(table(spark, texts), key="k").collect()}
    mail = re.compile(r"\S+@example\.org")
    assert mail.search(found[2].text)[0] == mail.search(found[3].text)[0]
    assert re.fullmatch(r"call \+\d \(\d{3}\) \d{3}-\d{4} or \S+", found[2].text) and "555-7713" not in found[2].text
    assert re.fullmatch(r"Frau [A-Z][a-z]+ met Mr [A-Z][a-z]+ [A-Z][a-z]+ at [\d.]+", found[4].text) and "Brown" not in found[4].text
    card = re.search(r"\d{16}", found[3].text)[0]
    assert sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(card)) % 10 == 0
    assert len({found[k].text for k in range(5, len(texts))}) == len(texts) - 5 and found[0].text is None


def test_a_person_stays_the_same_by_full_name_and_surname(spark):
    # Made-up people.
    texts = ["Mrs Ada Quill wrote to Mr Ben Quill's bank. MS QUILL", "Mrs. Quill and Ms QUILL, then Г-жа Мария Петрова", *(f"Mr {c}ob Tarn" for c in "BJRTL" * 6)]
    texts += [f"Mr {a}{b}el Stone" for a in "ABCDEFGH" for b in "aeiou"]
    found = [r.text for r in pii.replace_personal_data(table(spark, texts), key="k").orderBy("doc_id").collect()]
    first = re.fullmatch(r"Mrs ([A-Z][a-z]+) ([A-Z][a-z]+) wrote to Mr ([A-Z][a-z]+) (\w+)'s bank. MS ([A-Z]+)", found[0])
    second = re.fullmatch(r"Mrs\. (\w+) and Ms ([A-Z]+), then Г-жа ([А-Я][а-я]+) ([А-Я][а-я]+)", found[1])
    assert first[2] == first[4] == first[5].capitalize() == second[1] == second[2].capitalize() != "Quill" and first[1] != first[3]
    assert len(set(found[2:])) == 5 + 40


def test_names_are_replaced_wherever_the_document_repeats_them(spark):
    # Made-up people.
    texts = ["Mr John Brown called. Brown said: John's brownie, BROWN! Write to Brown@mail.example", "Mr John Paul Smith met Mrs Green Mr Brown's House", "Brown bread"]
    found = [r.text for r in pii.replace_personal_data(table(spark, texts), key="k").orderBy("doc_id").collect()]
    first = re.fullmatch(r"Mr (\w+) (\w+) called\. (\w+) said: (\w+)'s brownie, ([A-Z]+)! Write to \w+@example\.org", found[0])
    assert first[2] == first[3] == first[5].capitalize() != "Brown" and first[1] == first[4] != "John"
    second = re.fullmatch(r"Mr (\w+) (\w+) (\w+) met Mrs (\w+) Mr (\w+)'s House", found[1])
    assert second[1] == first[1] and second[5] == first[2] and not {"Paul", "Smith", "Green"} & set(second.groups())
    assert found[2] == texts[2]


def test_phone_numbers_of_each_country_are_replaced(spark):
    # Made-up numbers, and dates and a fraction that are none.
    phones = [
        "+44 20 7946 0958", "020 7946 0958", "+49 30 901820", "030/901820", "+49 (0)151 23456789", "+33 1 23 45 67 89", "01.23.45.67.89",
        "+34 912 345 678", "0034 912 345 678", "+1 (017) 555-7713",
    ]
    others = ["01.02.2024 12:30", "2024-01-02 10:30:00", "01 2024 - 12 2025", "3.0123456"]
    found = [r.text for r in pii.replace_personal_data(table(spark, [f"call {x}, now" for x in phones + others]), key="k").orderBy("doc_id").collect()]
    for phone, text in zip(phones, found):
        assert phone not in text and re.sub(r"\d", "9", text) == re.sub(r"\d", "9", f"call {phone}, now")
    assert found[len(phones):] == [f"call {x}, now" for x in others]


def test_numbers_that_are_no_phone_numbers_stay(spark):
    # Made-up times, order numbers and phone numbers.
    texts = ["at 1709251200 order 4815162342", "ids 1709251200,1709251500", "phone: 2025550143", "202-5550143 or 202555-0143"]
    found = [r.text for r in pii.replace_personal_data(table(spark, texts), key="k").orderBy("doc_id").collect()]
    assert found[:2] == texts[:2]
    assert re.fullmatch(r"phone: \d{10}", found[2]) and re.fullmatch(r"\d{3}-\d{7} or \d{6}-\d{4}", found[3])
    assert found[2] != texts[2] and found[3] != texts[3]


def test_names_without_titles_and_accounts_are_replaced(spark):
    # Made-up people; the account numbers are the usual examples of their form.
    texts = ["Dr Brown met John Smith. Smith and Prof. Jane Green left.", "pay DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432 now", "Order AB12, john smith, Paris"]
    found = [r.text for r in pii.replace_personal_data(table(spark, texts), key="k").orderBy("doc_id").collect()]
    first = re.fullmatch(r"Dr (\w+) met (\w+) (\w+)\. (\w+) and Prof\. (\w+) (\w+) left\.", found[0])
    assert first[3] == first[4] and not {"Brown", "John", "Smith", "Jane", "Green"} & set(first.groups())
    accounts = re.fullmatch(r"pay (DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d) or (GB\d\dWEST\d{14}) now", found[1])
    for account, old in zip(accounts.groups(), ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"), strict=True):
        digits = account.replace(" ", "")
        assert account != old and int("".join(str(int(c, 36)) for c in digits[4:] + digits[:4])) % 97 == 1
    assert found[2] == texts[2]


def test_long_texts_take_time_in_proportion(spark):
    # Made-up server logs, each line with a digest and an address.
    def seconds(lines):
        text = "\n".join(f"request {k:032x} from user{k}@mail.example.com" for k in range(lines))
        start = time.monotonic()
        masked = secrets.mask_secrets(secrets.find_secrets(table(spark, [text])))
        replaced = pii.replace_personal_data(masked, key="k").first().text
        assert replaced.count("[SECRET]") == replaced.count("@example.org") == lines
        return time.monotonic() - start

    seconds(100)
    assert seconds(16_000) < 8 * seconds(4000)


def test_plain_prose_is_passed_over_quickly(spark):
    # Made-up words, without any personal data.
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(500)]
    docs = table(spark, [" ".join(rng.choices(words, k=20_000)) for _ in range(20)]).coalesce(1).cache()

    def seconds(pattern):
        start = time.monotonic()
        assert docs.agg(F.sum(F.size(find_spans(F.col("text"), pattern)))).first()[0] == 0
        return time.monotonic() - start

    seconds(pii.PATTERN)
    assert min(seconds(pii.PATTERN) for _ in range(2)) < 7 * min(seconds("[0-9]{9}@") for _ in range(2))


def test_signs_are_no_letters_and_long_words_are_scored_whole():
    assert language.words_of("½ ² Ⅷ 12") == [] and language.words_of("Ab½c d") == ["ab", "c", "d"]
    chances = {"▁": 0.1, "a": 0.2, "b": 0.3, "▁a": 0.4, "ab": 0.5, "": 1e-9}
    scorer = language.Scorer((["x"], [0.0], {piece: [float(np.log(p))] for piece, p in chances.items()}))
    for word in ("ab" * 60, "z" * 100, "abz" * 500):
        text, ways = "▁" + word, [Fraction(1)] + [Fraction(0)] * (len(word) + 1)
        for i in range(len(text)):
            for j in (i + 1, i + 2):
                chance = chances.get(text[i:j], chances[""] if j == i + 1 else 0)
                if j <= len(text):
                    ways[j] += ways[i] * Fraction(chance)
        expected = math.log(ways[-1].numerator) - math.log(ways[-1].denominator)
        assert scorer.words([word])[0, 0] == pytest.approx(expected)


def test_colliding_surrogates_are_drawn_again(spark, monkeypatch):
    few = lambda kind, entity, seed, draw: F.substring(seed, 1, 1)
    monkeypatch.setattr(pii, "_surrogate", few)
    entities = spark.range(12).select(F.lit("email").alias("kind"), F.concat(F.lit("person"), "id").alias("entity"))
    assert pii.surrogates(entities, "k").select("surrogate").distinct().count() == 12


def test_quality_measures_match_a_plain_count(spark):
    texts = [*ODD_TEXTS, "same line here\n" * 6 + prose(random.Random(2), 40), *(prose(random.Random(k), 50) for k in range(30)), "### $$$ %%% " * 20]
    found = {r.doc_id: r for r in quality.score_documents(table(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(words) < 3000 else set()
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[k]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines)) and row.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
    assert all(found[k].kept for k in range(len(ODD_TEXTS) + 1, len(texts) - 1)) and not found[len(texts) - 1].kept


def test_empty_tables_give_empty_results(spark, work_dir):
    docs = table(spark, ["x"]).where("doc_id < 0")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label string")
    token_files.write_token_files(docs, f"{work_dir}/none", tokenizer_path(WORD_FILE))
    model = language.learn(docs.withColumn("lang", F.lit("en")), tokenizer_path(language.PIECE_FILE))
    for result in (
        embedding_links.link_vectors(vectors), shingle_join.link_documents(docs), quality.score_documents(docs), mixing.mix(docs),
        secrets.find_secrets(docs), pii.replace_personal_data(docs, "k"), packing.pack_documents(docs, tokenizer_path(BYTE_FILE)),
        token_spans.section_tokens(docs, tokenizer_path(BYTE_FILE)), language.identify(docs, model), token_files.read_token_files(spark, f"{work_dir}/none"),
    ):
        assert result.count() == 0
