"""Text operators on small rows made up here, against plain re-computations."""

import hashlib
import math
import os
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

from clicklens.llm import bpe, language_model, licenses, mixing, near_texts, quality, token_files, toxicity
from clicklens.llm.common import scratch_path, tokenizer_file

SCHEMA = "doc_id long, text string, source string, row string, size string, key string"


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random words, near copies, nulls, blanks, a long text, equal rows."""
    draw = random.Random(3)
    vocabulary = [f"{a}{b}{c}" for a in "btkm" for b in ("a", "é", "ou") for c in ("", "n", "st", "!", "Ä")]
    base = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(40)]
    changed = [" ".join(w if draw.random() > 0.01 else "new" for w in t.split(" ")) for t in base]
    odd = [None, "", " \n\t ", "one two", "All Rights Reserved. GNU General Public License, version 3", "CC BY cc by",
           " ".join(draw.choices(vocabulary, k=30_000)), "a" * 3000, "don't  12 ２３ <|endoftext|>"]
    return base + changed + base[:5] + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names that operators use inside.
    rows = [(i, t, [None, "a", "b", "c", "a", "a"][i % 6], "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_reaches_targets_and_repeats(docs, texts, empty):
    got = mixing.mixed_amounts(docs).toPandas()
    assert sorted(got["size"]) == sorted(len(words(t)) for t in texts)
    assert (got["taken"] <= 3 * got["size"]).all()
    sources = got.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert ((sources["target"] - sources["taken"]).abs() <= 1).all()
    assert math.isclose(sources["target"].sum(), got["size"].sum())
    again = mixing.mixed_amounts(docs).toPandas()
    assert sorted(map(tuple, got.values.tolist())) == sorted(map(tuple, again.values.tolist()))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_amounts(empty).count() == 0


def test_mixed_documents_are_cut_where_a_target_ends(spark):
    long = "  ".join(f"w{i}" for i in range(30_000))
    rows = [(1, long, "a"), (2, long, "b"), (2, "x\ty\n", "b"), (3, " ", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixed_documents(docs).collect()
    taken = {s: sum(len(words(r.text)) for r in got if r.source == s) for s in "ab"}
    assert taken == {"a": 20_001, "b": 40_001}
    assert all((long + long).startswith(r.text) or r.text == "x\ty\n" for r in got if r.text[0] == "w")
    assert sum(r.text == long for r in got) == 1


def test_mix_spreads_sources_and_copies(spark):
    rows = [(i, "one two three four five", "c" if i < 5 else "ab"[i % 2]) for i in range(125)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = mixing.mixed_documents(docs).collect()
    places = [i for i, r in enumerate(got) if r.source == "c"]
    assert len(places) == 15
    for start in range(0, 125, 25):
        assert 2 <= sum(start <= i < start + 25 for i in places) <= 4
    assert all(len({got[i].doc_id for i in places[k : k + 5]}) == 5 for k in (0, 5, 10))


def test_bpe_equals_plain_merging(docs, texts, empty):
    coder = bpe.ByteBpe(tokenizer_file(bpe.RANK_FILE))
    got = {r.doc_id: r for r in bpe.encoding_digests(docs, tokenizer_file(bpe.RANK_FILE)).collect()}
    for i, text in enumerate(texts):
        plain = [coder.ranks[t] for w in coder.pattern.findall((text or "")[:20_000]) for t in coder.merge(w.encode())]
        if len(text or "") <= 20_000:
            packed = b"".join(x.to_bytes(4, "little") for x in plain)
            assert (got[i].n_tokens, got[i].ids_sha256) == (len(plain), hashlib.sha256(packed).hexdigest())
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.encoding_digests(empty, tokenizer_file(bpe.RANK_FILE)).count() == 0


def test_token_files_hold_every_document_in_order(spark, docs, texts, empty):
    definition = tokenizer_file(token_files.TOKENIZER)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    folder = scratch_path(spark, "test-token-files")
    keys = token_files.write_token_files(docs, definition, folder)
    got = token_files.read_token_files(keys, folder, definition).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(got, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        packed = b"".join(x.to_bytes(4, "little") for x in ids)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(packed))
        start += len(ids)
    nothing = token_files.write_token_files(empty, definition, scratch_path(spark, "test-token-files"))
    assert token_files.read_token_files(nothing, folder, definition).count() == 0


def test_near_texts_equal_brute_force(docs, texts, empty):
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    component = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and 100 * len(x & y) >= 85 * len(x | y) and component[a] != component[b]:
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_texts.near_groups(docs).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}
    assert len(set(component)) < len(texts)
    assert near_texts.near_groups(empty).count() == 0


def test_texts_with_half_their_words_in_common_form_no_cluster(spark):
    common = " ".join(f"common{i}" for i in range(600))
    rows = [(i, common + "".join(f" own{i}-{j}" for j in range(500))) for i in range(12)]
    sets = near_texts.fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), 4, 80)
    assert near_texts.candidate_edges(sets, 80).count() == 0


def test_near_copies_meet_once(spark):
    met = spark.createDataFrame([(s, d) for s in range(9) for d in ((1, 2) if s < 5 else (1, 2, 3))], "shingle long, doc_id long")
    kept = near_texts.telling_shingles(met).collect()
    assert sorted(map(tuple, kept)) == [(0, 1), (0, 2), (5, 1), (5, 2), (5, 3)]


def test_one_text_of_each_group_and_of_each_id_stays(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(1, text), (2, text), (3, "another text"), (3, "another text"), (4, None), (None, text), (None, None)]
    kept = near_texts.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, text), (1, text), (3, "another text"), (4, "")]


def test_license_places(docs, texts, empty):
    got = {r.doc_id: r for r in licenses.license_summary(docs).collect()}
    notice = got[texts.index("All Rights Reserved. GNU General Public License, version 3")]
    assert (notice.n_words, notice.n_base, notice.first_word, notice.last_word) == (9, 2, 0, 4)
    assert (notice.base_labels, notice.labels) == ("gpl,reserved", "gpl,gpl-3.0,reserved")
    assert got[texts.index("CC BY cc by")].n_base == 2
    assert (got[texts.index(None)].n_words, got[texts.index(None)].labels, got[texts.index(None)].first_word) == (0, "", None)
    assert licenses.license_summary(empty).count() == 0


MIT_LICENSE = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD_LICENSE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS “AS IS” AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_license_terms_are_mandatory(spark):
    cc = "Creative Commons Attribution"
    # The altered conditions are made up for this test.
    expected = {
        f"{cc} 4.0 International License": "cc-by",
        f"{cc} License": "cc-by",
        f"{cc} 3.0 United States License": "cc-by",
        f"{cc}-NonCommercial 4.0 International License": "cc-by-nc",
        f"{cc}-ShareAlike 4.0 International License": "cc-by-sa",
        f"{cc}-NoDerivatives 4.0 International License": "cc-by-nd",
        f"{cc}-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
        f"{cc}-Noncommercial-No Derivative Works 3.0 Unported License": "cc-by-nc-nd",
        f"{cc} Sharing Permitted License": "",
        "CC BY 4.0": "cc-by",
        "CC BY-NC 4.0": "cc-by,cc-by-nc",
        "CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa",
        MIT_LICENSE: "mit",
        MIT_LICENSE.replace("without restriction", "for good, not evil"): "",
        MIT_LICENSE.replace("shall be included", "may be left out"): "",
        BSD_LICENSE: "bsd",
        BSD_LICENSE.replace("3. Neither", "4. Neither").replace("1. R", "* R"): "bsd",
        "\n".join(x for x in BSD_LICENSE.split("\n") if not x.startswith(("3. ", "products"))): "bsd",
        BSD_LICENSE.replace("must retain", "need not retain"): "",
    }
    rows = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.license_summary(rows).collect()}
    assert {text: got[i] for i, text in enumerate(expected)} == expected


def test_template_markup():
    either = licenses.TemplateAutomaton([("x", "a ( b | c d ) e")])
    assert [either.matches(t.encode().split(), 0).get("x") for t in ("a b e", "a c d e", "a e", "a b c d e")] == [3, 4, None, None]
    auto = licenses.TemplateAutomaton([("x", "a [ b ] *2 c")])
    ends = {t: auto.matches(t.encode().split(), 0).get("x") for t in ("a c", "a b c", "a q r c", "a b q r c", "a q r s c", "b c")}
    assert ends == {"a c": 2, "a b c": 3, "a q r c": 4, "a b q r c": 5, "a q r s c": None, "b c": None}


def test_word_codes_do_not_depend_on_the_place():
    """Equal words have equal codes and others do not, also across the stretches a long text is read in."""
    draw = random.Random(3)
    known = ["Ab", "ab", "ba", "a" * 64, "a" * 65, "é", "x" * (language_model.STRETCH + 7), *[str(i) for i in range(3000)]]
    for blanks in (" ", "\t\n ", " " * language_model.STRETCH):
        chosen = [draw.choice(known) for _ in range(400 if len(blanks) > 3 else 20_000)]
        codes = language_model.tokens(blanks + blanks.join(chosen)).tolist()
        assert len(codes) == len(chosen) + 1 and codes[-1] == language_model.END
        of = dict(zip((word.lower() for word in chosen), codes))
        assert codes[:-1] == [of[word.lower()] for word in chosen] and len(set(of.values())) == len(of)
    exact = language_model.tokens("b" * language_model.STRETCH).tolist()
    assert exact == language_model.tokens(" " + "B" * language_model.STRETCH + " ").tolist()
    assert language_model.tokens("").tolist() == language_model.tokens(" \n").tolist() == [language_model.END]


def test_language_model_base_is_exact(docs, texts, empty):
    got = {r.doc_id: r for r in language_model.score_documents(docs, docs.where("doc_id % 4 > 0")).collect()}
    counts = {}
    for i, text in enumerate(texts):
        if i % 4:
            for word in [*words(text), None]:
                counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, text in enumerate(texts):
        own = [counts.get(word, 0) for word in [*words(text), None]]
        base = sum(math.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1))) for c in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(c > 0 for c in own), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
    assert language_model.score_documents(docs, empty).count() == len(texts)
    assert language_model.score_documents(empty, docs).count() == 0


@pytest.mark.parametrize("filter_mb", [language_model.FILTER_MB, 0])
def test_pairs_seen_once_count(spark, filter_mb):
    training = spark.createDataFrame([(1, "red fox runs"), (2, "grey owl sleeps")], "doc_id long, text string")
    asked = spark.createDataFrame([(3, "red fox sleeps"), (4, "fox red"), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r.score - r.base_score for r in language_model.score_documents(asked, training, filter_mb).collect()}
    everything = 8 + 0.1 * 8
    weight = language_model.PAIR_WEIGHT
    gain = lambda together, before, word: math.log10(1 - weight + weight * together / before / ((word + 0.1) / everything))
    none = math.log10(1 - weight)
    # Every text ends with an end token, which also stands before its first word.
    assert math.isclose(got[3], gain(1, 2, 1) + gain(1, 1, 1) + none + gain(1, 1, 2), rel_tol=1e-9)
    assert math.isclose(got[4], 3 * none, rel_tol=1e-9)
    assert math.isclose(got[5], none, rel_tol=1e-9)


def test_pairs_improve_scores_of_unseen_text(spark, sf0001):
    """Documents that the model has not seen are likelier with pairs than without."""
    scores = language_model.language_model_scores(spark, sf0001).where("held_out")
    with_pairs, without = scores.selectExpr("sum(score)", "sum(base_score)").first()
    assert with_pairs > 0.95 * without


@pytest.mark.parametrize("room", [0, 3, 5])
def test_rare_words_are_looked_up(spark, monkeypatch, room):
    """Scores do not depend on how many words' counts are broadcast."""
    docs = spark.createDataFrame([(i, "a a a b b c d " * i + f"e{i}") for i in range(1, 6)], "doc_id long, text string")
    ask = lambda: {r.doc_id: (r.n_known, round(r.base_score, 9)) for r in language_model.score_documents(docs, docs.where("doc_id < 5")).collect()}
    expected = ask()
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", room)
    assert ask() == expected


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented documents: every fifth insults with made-up words, every seventh is shouted."""
    draw = random.Random(5)
    plain = [a + b for a in ("ta", "lo", "mi", "re", "su") for b in ("ran", "del", "pos", "kin", "ver")]
    rows = []
    for i in range(400):
        found = draw.choices(plain, k=60)
        if i % 5 == 0:
            found[10:14] = ["you", "grobnik", "zlotty", "grobnik"]
        text = " ".join(found)
        rows.append((i, text.upper().replace(" ", "!! ") if i % 7 == 0 else text, int(i % 7 > 0), int(i % 5 == 0)))
    rows += [(400, None, None, None), (401, "", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_toxicity_on_held_out_documents(labelled, empty):
    docs, labels = labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic")
    scored = toxicity.fit(docs, labels).scored(docs, "score").join(labels, "doc_id").toPandas()
    held_out = scored[[zlib.crc32(str(i).encode()) % 5 == 0 for i in scored["doc_id"]]].dropna()
    assert ((held_out["score"] >= 0.5) == (held_out["toxic"] == 1)).mean() > 0.95
    assert scored["score"].between(0, 1).all()
    assert toxicity.fit(docs, labels.limit(0)).scored(docs, "score").where("score = 0").count() == 402


def test_quality_keeps_good_text(labelled):
    docs, labels = labelled.select("doc_id", "text"), labelled.select("doc_id", "quality")
    kept = quality.resampled_documents(docs, labels).join(labels, "doc_id").toPandas()
    assert (kept["quality"] == 1).sum() >= 0.97 * 342
    assert (kept["quality"] == 0).sum() <= 3
    assert quality.resampled_documents(docs, labels.limit(0)).count() == 402
