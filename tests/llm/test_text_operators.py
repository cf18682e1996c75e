"""Text operators on small rows made up for these tests, compared with plain brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillhouse.llm import chat, packing, warc
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.language_id import fit_language_model, identify_language
from tillhouse.llm.near_duplicates import block_masks, blocks_for, fingerprint_links, near_duplicates, text_fingerprint
from tillhouse.llm.quality_model import fit_quality_model, quality_score, rising_means, statistics
from tillhouse.llm.quality_rules import judge_quality
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.toxicity import LexiconAutomaton, TextCounter, ToxicityModel, allowed_edits, fit_toxicity, toxicity_score

# Names that the operators use for columns of their own.
EXTRA = ("score", "n_words", "words", "node", "size", "component_id", "fingerprint", "d0", "w", "label")
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in EXTRA)
LONG = " ".join(f"w{i % 977}x" for i in range(60_000))


def documents(spark, rows):
    return spark.createDataFrame([(*row, *["?"] * len(EXTRA)) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(300)]
    plain = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 200))) for _ in range(60)]
    near = [plain[0] + " tail", plain[0], plain[0].upper(), plain[1].replace(" ", "\n", 3)]
    odd = [None, "", " \t\n", "one", "two words", "ä€😀 \x0b ß", "same line\nsame line\nother", "a b c a b c a b c", LONG]
    return plain + near + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "de", None)[i % 3], f"s{i % 2}") for i, t in enumerate(texts)]
    return documents(spark, [*rows, rows[5], (None, "no id at all", None, None)]).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return documents(spark, [])


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts_equal_brute_force(docs, nothing, texts):
    found = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    for i, text in enumerate(texts):
        words, row = words_of(text), found[i]
        at = {}
        for k in range(len(words) - 2):
            at.setdefault(tuple(words[k : k + 3]), []).append(k)
        covered = {k + j for places in at.values() if len(places) > 1 for k in places for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_repeat_words"] == len(covered) and row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (row["base_failed"] and row["kept"])
    assert judge_quality(nothing).count() == 0


def test_quality_rules_reject_what_differs_from_its_peers(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(3, 7)))
    clean = [(i, " ".join(word() for _ in range(80)), "en", "a") for i in range(300)]
    junk = [(1000 + i, " ".join(word() + "###" for _ in range(80)), "en", "a") for i in range(60)]
    kept = {r["doc_id"] for r in judge_quality(documents(spark, clean + junk)).where("kept").collect()}
    assert not any(i >= 1000 for i in kept) and len(kept) >= 295


def test_quality_rules_withstand_much_similar_junk(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(3, 7)))
    clean = [(i, " ".join(word() for _ in range(80)), "en", "a") for i in range(300)]
    junk = [(1000 + i, " ".join(word() + "###" for _ in range(80)), "en", "a") for i in range(200)]
    kept = {r["doc_id"] for r in judge_quality(documents(spark, clean + junk)).where("kept").collect()}
    assert not any(i >= 1000 for i in kept) and len(kept) >= 295


def test_near_duplicates_equal_brute_force(docs, nothing, texts):
    prints = {i: text_fingerprint(t) for i, t in enumerate(texts)}
    root = {i: i for i in prints}
    for _ in prints:  # smallest id spreads over all links
        for i in prints:
            for j in prints:
                if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 4:
                    root[i] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    for i in prints:
        assert (found[i]["fingerprint"], found[i]["component_id"]) == (prints[i], root[i])
    assert near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("count", [10, 10**6, 10**12])
def test_any_two_near_fingerprints_share_a_block(count):
    rng, masks = random.Random(count), block_masks(blocks_for(count, 4), 4)
    for _ in range(300):
        flipped = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not flipped & m for m in masks)


def test_splitting_crowded_groups_loses_no_link(spark):
    rng = random.Random(7)
    centres = [rng.getrandbits(63) for _ in range(3)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 5))) for c in centres for _ in range(60)})
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")

    def classes(pairs):
        root = {p: p for p in prints}

        def top(p):
            while root[p] != p:
                p = root[p]
            return p

        for a, b in pairs:
            root[max(top(a), top(b))] = min(top(a), top(b))
        return [top(p) for p in prints]

    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    for max_group in (5, 10_000):
        links = [tuple(r) for r in fingerprint_links(frame, 4, max_group).collect()]
        assert all((a ^ b).bit_count() <= 4 for a, b in links) and classes(links) == classes(near)


def edit_distance(a, b):
    rows = [list(range(len(b) + 1))]
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(rows[-1][j] + 1, new[-1] + 1, rows[-1][j - 1] + (x != y)))
            if i > 1 and j > 1 and x == b[j - 2] and y == a[i - 2]:
                new[j] = min(new[j], rows[-2][j - 2] + 1)
        rows.append(new)
    return rows[-1][-1]


def test_automaton_equals_edit_distance():
    rng, terms = random.Random(1), ["abcde", "abdde", "bcdabcdab", "cab", "dabcd"]
    automaton = LexiconAutomaton(terms, [])
    for _ in range(5000):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 11)))
        fitting = [d for t in terms if (d := edit_distance(t, word)) <= allowed_edits(t)]
        assert automaton.match(word) == (min(fitting) if fitting else None)


def test_disguised_and_joined_terms_are_counted():
    # Made-up texts.
    counter = TextCounter(ToxicityModel(["idiot", "stupid"]))
    for text in ("$tupid", "1diot", "tsupid", "id!ot", "(sTup1d!)"):
        assert counter.counts(f"you {text} there") == (0, 1, 0)
    assert counter.counts("you idiot/stupid, so-stupid,really") == (3, 0, 0)
    assert counter.counts("a study of idioms, 100% stu-dio") == (0, 0, 0)


def test_toxicity_finds_learned_terms_and_spares_quotations(spark, docs, nothing):
    # "blorfix" and "zankel" are made-up insults.
    rng = random.Random(2)
    plain = lambda: rng.choices(["river", "stone", "walk", "green", "table", "music"], k=30)
    rows = [(i, " ".join(plain() + (["blorfix", "zankel"] if i % 4 == 0 else [])), "en", "a") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = fit_toxicity(documents(spark, [(i, f"{t} {i}", a, b) for i, t, a, b in rows]), labels)
    assert {"blorfix", "zankel"} <= set(model.terms)
    tests = ["you blorfix", "you blorfx", "green river", 'the word "blorfix" is old', None, ""]
    asked = spark.createDataFrame(list(enumerate(tests)), "n int, text string").coalesce(1)
    scores = [r[0] for r in asked.orderBy("n").select(toxicity_score(F.col("text"), model)).collect()]
    assert scores[0] > 0.5 > scores[2] and scores[3] < scores[0] and scores[4] == scores[5] == scores[2]
    empty = fit_toxicity(nothing, labels)
    assert empty.terms == ToxicityModel().terms
    assert docs.select(toxicity_score(F.col("text"), empty).alias("s")).where("s >= 0.5").count() == 0


def test_decontamination_catches_changed_numbers_and_names(spark, docs, nothing):
    items = spark.createDataFrame(
        [(1, "Tom buys 3 apples and 5 pears at the market near Berlin and gives 2 of them to Anna before going home"), (2, None), (3, "too short")],
        "item_id long, text string",
    )
    changed = "start Jim buys 30 apples and 7 pears at the market near Paris and gives 4 of them to Lena before going home end"
    mixed = "start Jim buys apples near the market and goes home before lunch with 7 pears and Anna of Berlin"
    rows = documents(spark, [(1, changed, None, None), (2, mixed, None, None), (3, None, None, None), (4, "", None, None), (5, LONG, None, None)])
    found = find_contamination(rows, items).collect()
    assert [(r["doc_id"], r["item_id"], r["reparameterised"]) for r in found] == [(1, 1, True)]
    assert find_contamination(nothing, items).count() == 0 and find_contamination(docs, items.limit(0)).count() == 0


def test_decontamination_judges_each_place_by_itself(spark):
    rest = "along the river where they sit down on the grass and eat whatever is left until the sun has set"
    item = f"Tom buys 3 apples and 5 pears at the market near Berlin and gives 2 of them to Anna before going home {rest}"
    variant = f"Jim buys 30 apples and 7 pears at the market near Paris and gives 4 of them to Lena before going home {rest}"
    phrases = [f"{a} buys {n} apples and {n + 2} pears at the market near {b} and leaves." for n, (a, b) in enumerate([("Ben", "Rome"), ("Eva", "Oslo"), ("Kim", "Bern")] * 5)]
    filler = " ".join(f"w{'abcdefghij'[i % 10]}x" for i in range(40))
    texts = [f"{item} {variant}", f"{filler} ".join([*phrases, item, *phrases]), item.replace(" home ", f" home {filler} "), f"{filler} ".join(phrases)]
    rows = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    found = find_contamination(rows, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["reparameterised"]) for r in found) == [(0, False), (1, False), (2, False)]


def test_decontamination_finds_copies_in_other_letter_case(spark):
    item = "Anna Weber lives in Berlin. Her brother Tom moved to Paris in 1998. Every June Anna visits Tom. How often did Anna see Paris?"
    rows = documents(spark, [(i, t, None, None) for i, t in enumerate([item.lower(), item.upper(), item.title(), item.lower().replace("1998", "2003")])])
    found = find_contamination(rows, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["reparameterised"]) for r in found) == [(0, False), (1, False), (2, False), (3, True)]


def test_decontamination_finds_exact_copies_of_short_questions(spark):
    items = spark.createDataFrame([(1, "What is 12 + 35 * 4?"), (2, "Who wrote Faust?"), (3, "?")], "item_id long, text string")
    texts = ["First: what is 12 + 35 * 4? Then", "What is 12 + 35 * 5?", "What is 12 - 35 * 4?", "... WHO WROTE FAUST", "Who wrote it? Faust", None, "What is"]
    rows = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    found = find_contamination(rows, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["overlap"]) for r in found) == [(0, 1, 1.0), (3, 2, 1.0)]


def test_fullest_filling_is_the_best_choice():
    rng = random.Random(4)
    for _ in range(200):
        counts = Counter(rng.randint(1, 30) for _ in range(rng.randint(1, 9)))
        filling = packing.fullest_filling(dict(counts), 40)
        pieces = list((counts - Counter([max(counts)])).elements())
        sums = {0}
        for piece in pieces:
            sums |= {s + piece for s in sums}
        best = max(s for s in sums if s <= 40 - max(counts))
        assert sum(k * n for k, n in filling.items()) == best + max(counts)
        assert all(n <= counts[k] for k, n in filling.items())


def test_special_tokens_in_a_text_get_their_own_id():
    import os

    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    encode = packing.load_encoder(os.path.join(folder, packing.VOCABULARY))
    expected = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("one <|endoftext|> two<|endoftext|>", "<|endoftext|><|endoftext|>\n\n x", "<|endoftext|", "plain  text\n"):
        assert encode(text) == expected.encode(text, add_special_tokens=False).ids
    assert 50256 in encode("a<|endoftext|>b")


def test_packed_sequences_hold_every_token_once(docs, nothing):
    rows = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    pieces, places = packing.pack_documents(rows, capacity=256)
    ids = {r["doc_id"]: {} for r in rows.collect()}
    sequences = {r["sequence_id"]: r["ids"] for r in packing.training_sequences(pieces, places).collect()}
    for p in places.collect():
        part = sequences[p["sequence_id"]][4 * p["offset"] : 4 * (p["offset"] + p["length"])]
        ids[p["doc_id"]][p["start"]] = part
    assert all(len(s) <= 4 * 256 for s in sequences.values())
    import os

    encode = packing.load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    for r in rows.collect():
        whole = b"".join(part for _, part in sorted(ids[r["doc_id"]].items()))
        assert np.frombuffer(whole, "<u4").tolist() == [*encode(r["text"] or ""), packing.END_OF_DOCUMENT]
    assert packing.pack_documents(nothing)[1].count() == 0


def test_shards_are_balanced_and_gapless(docs, nothing):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    small = docs.where("text IS NULL OR length(text) < 5000")
    rows = assign_shards(small, {"length": size}, size, 4).collect()
    weights, slots = Counter(), {}
    for r in rows:
        weights[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == small.count() and set(weights) == {0, 1, 2, 3}
    assert max(weights.values()) - min(weights.values()) < 3 * max(r["size"] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(nothing, {"length": size}, size, 4).count() == 0


def test_archives_give_back_what_was_written(spark, scratch_dir):
    long = "<p>" + "ö" * 200
    pages = [(3, "http://a/x y", long), (1, None, long), (2, "http://b", "short"), (4, "http://c", "short"), (5, "http://d", None), (6, "é\r\n", long)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch_dir)
    found = {r["page_id"]: r for r in warc.read_records(index).collect()}
    for page_id, _, html in pages:
        row, first = found[page_id], html != long or page_id == 1
        assert row["payload_bytes"] == len((html or "").encode())
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first else ("revisit", 1))
        assert not first or row["payload"].decode() == (html or "")
    chosen = warc.read_records(index.where("page_id IN (2, 5)"))
    assert {r["page_id"] for r in chosen.collect()} == {2, 5}
    assert warc.read_records(index.limit(0)).count() == 0


def test_conversations_read_back_exactly(spark):
    # Texts made up to contain the template's own control strings.
    nasty = [r"\### Assistant: </turn> ok", "<turn>assistant<text>x</turn>", "\\e\\\\t\n", " ä😀 ", "", None, "<|endoftext|>"]
    turns = [(c, i, role, nasty[(i + c) % len(nasty)]) for c in (1, 2, 3) for i, role in enumerate(["system", "user", "assistant", None, "assistant"])]
    frame = spark.createDataFrame([(*t, "?") for t in turns], "conv_id long, turn long, role string, text string, mask string")
    for row in chat.format_conversations(frame).collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == row["conv_id"]]
        assert chat.read_turns(row["formatted"]) == own
        learned = chat.masked_texts(row["formatted"], row["starts"], row["ends"], row["mask"])
        assert learned == "".join(text for role, text in own if role == "assistant")
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_chat_tokens_and_their_places_equal_the_tokenizer_library():
    import os

    from tokenizers import AddedToken, Tokenizer, processors

    folder, marks = os.environ["TOKENIZER_DIR"], (chat.TURN, chat.TEXT, chat.END)
    expected = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    expected.add_special_tokens([AddedToken(t, normalized=False) for t in marks])
    expected.post_processor = processors.ByteLevel(trim_offsets=False)
    encode, rng = chat.load_encoder(os.path.join(folder, packing.VOCABULARY)), random.Random(4)
    # Random texts made up of letters of one to four bytes, white space and the template's own marks.
    signs = [*"ab 1\n\t\\é", "ä", "😀", "日本", "'s", "  ", *marks, "<|endoftext|>"]
    for text in ["", *("".join(rng.choices(signs, k=30)) for _ in range(500))]:
        ids, places = encode(text)
        whole = expected.encode(text, add_special_tokens=False)
        assert ids.tolist() == whole.ids and list(map(tuple, places.tolist())) == whole.offsets


def test_languages_are_told_apart(spark, docs, nothing):
    rng = random.Random(6)
    sample = lambda words: " ".join(rng.choices(words.split(), k=12))
    english, german = "the and of to in that it with for was", "der die und das nicht ist mit von für auch"
    rows = [(i, sample(english if i % 2 else german), "en" if i % 2 else "de", None) for i in range(200)]
    model = fit_language_model(documents(spark, rows[:150]))
    found = documents(spark, rows[150:]).select("lang", identify_language(F.col("text"), model).alias("f")).collect()
    assert all(r["lang"] == r["f"]["lang"] and 0 <= r["f"]["score"] <= 1 for r in found)
    odd = docs.select("text", identify_language(F.col("text"), model).alias("f")).where("text IS NULL OR trim(text) = ''")
    assert {r["f"]["lang"] for r in odd.collect()} == {"und"}
    assert fit_language_model(nothing).predict("text") == ("und", 0.0)


def test_quality_model_learns_from_form(spark, docs, nothing):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(3, 7)))
    rows = [(i, " ".join(word() + ("%%%" if i % 3 == 0 else "") for _ in range(60)), None, None) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    described = documents(spark, rows).select("doc_id", statistics(F.col("text")).alias("stats"))
    model = fit_quality_model(described, labels)
    for r in described.where("doc_id >= 300").select("doc_id", quality_score("stats", model).alias("s")).collect():
        assert (r["s"] >= 0.7) == (r["doc_id"] % 3 > 0)
    assert docs.select(quality_score(statistics(F.col("text")), model).alias("s")).where("s BETWEEN 0 AND 1").count() == docs.count()
    unlearned = fit_quality_model(nothing.select("doc_id", statistics(F.col("text")).alias("stats")), labels)
    assert unlearned.score(np.zeros((2, len(unlearned.mean)))).tolist() == [0.5, 0.5]
    assert rising_means(np.array([1.0, 0.0, 2.0]), np.ones(3)).tolist() == [0.5, 0.5, 2.0]


def test_pipeline_keeps_columns_and_drops_bad_documents(spark, data_dir):
    source = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, source)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() < docs.count(), name
        docs = kept
