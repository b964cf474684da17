"""Text operators against brute force, exact round trips and held-out accuracy, on small
rows that the tests make up, odd ones included."""

import os
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import bpe, chat, components, embeddings, jaccard, languages, mixing, pages, quality, sharding, toxicity
from quarry.llm.training import fit_in_one_task

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "x", "a b", "a b", "</s> <|endoftext|>!", "é 漢字 😀 \x00 \x1c ok", "word " * 3000, "z" * 5000]


def documents(spark, texts, **extra):
    rows = [(i, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumns({name: F.lit(value) for name, value in extra.items()})


def test_tokens_equal_the_tokenizers_library_and_decode_back(spark):
    random.seed(1)
    parts = ["the", " ", "  ", "\n", "é", "漢", "'s", "12", "aaaa", "==", "<|endoftext|>", "\x1c", " ", "in", "g"]
    texts = ODD_TEXTS + ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(300)]
    vocabulary = bpe.read_vocabulary()
    encoded = bpe.encode_documents(documents(spark, texts, n_tokens=-1), vocabulary)
    rows = encoded.withColumn("back", bpe.decode_column(F.col("token_ids"), vocabulary)).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    for row in rows:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert list(memoryview(bytes(row.token_ids)).cast("I")) == expected
        assert (row.n_tokens, row.back) == (len(expected), row.text or "")
    assert bpe.encode_documents(documents(spark, []), vocabulary).count() == 0


def brute_force_groups(texts, size, percent):
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)] or [tuple(words)] * bool(words)
        sets.append(set(runs))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("block", [components.BLOCK, 300])
def test_similar_documents_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(components, "BLOCK", block)  # a small one splits the groups
    random.seed(2)
    base = [f"w{i}" for i in range(60)]
    near = []
    for _ in range(40):
        words = list(random.choice([base, near[-1].split()] if near else [base]))
        words[random.randrange(60)] = f"v{random.randrange(99)}"
        near.append(" ".join(words))
    texts = ODD_TEXTS + near + near[:3] + [" ".join(random.choices(base, k=30)) for _ in range(20)]
    found = jaccard.similar_documents(documents(spark, texts), 4, 85).collect()
    assert sorted(map(tuple, found)) == brute_force_groups(texts, 4, 85)


def test_one_document_of_each_group_is_kept(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f", None, "other words than these here"], component="clash")
    twice = docs.union(docs.where("doc_id = 3"))
    kept = jaccard.one_per_group(twice)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


@pytest.mark.parametrize("rows", [embeddings.CELL_ROWS, 20])
def test_similar_vectors_equal_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr(embeddings, "CELL_ROWS", rows)
    random_source = np.random.default_rng(3)
    vectors = random_source.normal(size=(150, 16))
    vectors[100:140] = vectors[:40] + random_source.normal(size=(40, 16)) * 0.05
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(150, vectors[0].tolist())]
    odd = [(151, None), (152, [0.0] * 16), (153, [float("nan")] * 16), (154, [1.0, None]), (155, [2.0])]
    frame = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embeddings.similar_vectors(frame).collect()}
    all_vectors = np.array([v for _, v in table])
    all_vectors /= np.linalg.norm(all_vectors, axis=1, keepdims=True)
    close = (all_vectors @ all_vectors.T >= 0.9) & ~np.eye(len(table), dtype=bool)
    assert [found[i].n_links for i in range(151)] == close.sum(1).tolist()
    assert found[150].component_id == 0 and not found[150].kept
    assert all(found[i].kept and found[i].n_links == 0 for i, _ in odd)


def test_pairs_near_the_threshold_are_found_in_a_crowded_cell(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 10_000)  # one cell for all
    random_source = np.random.default_rng(4)
    one, other = random_source.normal(size=(2, 1500, 32))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = random_source.uniform(0.9001, 0.93, (1500, 1))
    table = np.concatenate([one, cosine * one + np.sqrt(1 - cosine**2) * other])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    links = {r.vec_id: r.n_links for r in embeddings.similar_vectors(frame).collect()}
    assert all(links[i] == links[i + 1500] for i in range(1500))
    assert sum(links[i] for i in range(1500)) >= embeddings.RECALL * 1500


def test_mix_reaches_its_targets(spark):
    texts = ["w " * (1 + i % 7) for i in range(600)] + [None]
    docs = documents(spark, texts, size="clash").withColumn("source", F.when(F.col("doc_id") % 4 > 0, F.concat(F.lit("s"), F.col("doc_id") % 4)))
    mixed = mixing.mix_documents(docs).toPandas()
    assert len(mixed) == 601 and (mixed.copies <= 2).all()
    sizes = mixed.groupby("source", dropna=False)["size"].sum()
    taken = (mixed["copies"] * mixed["size"]).groupby(mixed["source"].fillna("null")).sum()
    targets = mixed.assign(source=mixed["source"].fillna("null")).groupby("source").target.first()
    assert abs(targets.sum() - 1.5 * sizes.sum()) < 1e-6
    assert (abs(taken - targets) <= 3.5).all()
    again = mixing.mix_documents(docs).toPandas()
    assert Counter(map(tuple, again[["doc_id", "copies"]].values)) == Counter(map(tuple, mixed[["doc_id", "copies"]].values))


def test_shards_hold_every_row_once_in_gapless_slots(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 50)
    records = spark.range(700).selectExpr("CASE WHEN id < 300 THEN 7 ELSE id END AS doc_id", "CAST(NULL AS STRING) AS shard")
    rows = sharding.shuffle_into_shards(records, 16).collect()
    assert Counter(r.doc_id for r in rows) == Counter([7] * 300 + list(range(300, 700)))
    counts = Counter(r.shard for r in rows)
    assert len(counts) == 16 and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in counts.items() for i in range(n)}
    assert sharding.shuffle_into_shards(records.limit(0)).count() == 0


def test_shards_on_disk_hold_whole_documents(spark, small_tables_dir):
    listed = sharding.shard_documents_job(spark, small_tables_dir)
    folders = {os.path.dirname(os.path.dirname(f)) for f in listed.inputFiles()}
    assert len(folders) == 1
    stored = spark.read.parquet(folders.pop())
    documents = spark.read.parquet(f"{small_tables_dir}/documents.parquet")
    assert Counter(stored.select(*documents.columns).collect()) == Counter(documents.collect())
    places = {(r.doc_id, r.shard, r.slot) for r in stored.collect()}
    assert places == {(r.doc_id, r.shard, r.slot) for r in listed.collect()}
    assert {r.shard for r in listed.collect()} == set(range(sharding.SHARDS))


def test_quality_measures_and_proven_cutoffs(spark):
    texts = ODD_TEXTS + ["a b c d e f a b c d e", "one\ntwo\none\n\n\n", "#$ ok && <b>"]
    for row in quality.measure(documents(spark, texts)).collect():
        words = WORD.findall(row.text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        covered = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 5)}
        lines = [x for x in (row.text or "").split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (row.n_dup_lines, row.n_symbols) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", row.text or "")))
    rows = [("a", True, 0)] * 900 + [("a", False, 20)] * 50 + [(None, True, 0)] * 20
    cutoffs = quality.proven_cutoffs(spark.createDataFrame(rows, "stratum string, good boolean, excess int")).collect()
    assert [(r.stratum, r.cutoff) for r in cutoffs] == [("a", quality.CUTOFFS[10])]


def test_event_log_folds_and_reads_back(spark):
    # Made-up chat events: streamed text, an edit and a regenerated answer.
    events = [
        (1, 1, 0, "append", "user", "helo"), (1, 2, 1, "append", "assistant", "old"), (1, 3, 0, "edit", "user", "hello </s>"),
        (1, 4, 1, "append", "assistant", "fi"), (1, 5, 1, "append", "assistant", "rst"), (1, 6, 1, "regenerate", "assistant", "se"),
        (1, 7, 1, "append", "assistant", "cond\\ <|end|> [INST]"), (2, 1, 0, "append", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq int, message int, event string, role string, text string")
    formatted = chat.render(chat.fold_events(log))
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in chat.read_back(formatted).collect()}
    assert back == {1: [("user", "hello </s>"), ("assistant", "second\\ <|end|> [INST]")], 2: [("", "")]}
    text = formatted.where("conv_id = 1").first().formatted
    assert text.count("<|end|>") == 2 and "</s>" not in text and "[INST]" not in text


def test_page_text_leaves_layout_out(spark):
    layout = '<nav><a href="/">Home</a></nav>{}<div class="ad box">Buy</div><p>About us</p><section id="comments">Nice!</section><footer>&copy; me'
    own = "<script>var t='</p>';</script><article><header><h1>A &amp; B</h1></header><p>one\n two<p><b>three</b><br></article>"
    table = [(1, "http://h/a/1", layout.format(own)), (2, "http://h/a/2", layout.format("<div>Plain text</div>")),
             (3, "http://h/a/3", layout.format("<div>More text</div>")), (4, None, None), (5, "http://h/b", "")]
    found = {r.page_id: r.text for r in pages.extract_texts(spark.createDataFrame(table, "page_id long, url string, html string").coalesce(1)).collect()}
    assert found[1] == "A & B\n\none two\n\nthree" and found[4] == found[5] == ""
    assert pages.main_text(pages.text_blocks(table[1][2]), pages.text_blocks(table[2][2])) == "Plain text"


def test_copies_of_an_unmarked_page_keep_their_text(spark):
    page = "<div>Home</div><div>{}</div><div>About us</div>"
    table = [(1, "http://h/a/1", page.format("One")), (2, "http://h/a/1", page.format("One")),
             (3, "http://h/a/1?utm_source=feed", page.format("One")), (4, "http://h/a/2", page.format("Two"))]
    frame = spark.createDataFrame(table, "page_id long, url string, html string").coalesce(1)
    assert {r.page_id: r.text for r in pages.extract_texts(frame).collect()} == {1: "One", 2: "One", 3: "One", 4: "Two"}


@pytest.mark.parametrize("page", [
    "<div class='page has-sidebar'><article><h2 id='search'>Head</h2><p>Body</article></div>",
    "<main class='with-sidebar'><div class='entry-header'><h1>Head</h1></div><p>Body</main>",
    "<form id='form'><div class='site-nav'>Menu</div><article><h1>Head</h1><p>Body<div class='share-buttons'>Post</div></article></form>",
])
def test_names_that_mention_layout_do_not_hide_the_article(page):
    assert pages.main_text(pages.text_blocks(page), []) == "Head\n\nBody"


@pytest.mark.parametrize("page, text", [
    ("<div title=Bob's>Text isn't lost</div>", "Text isn't lost"),
    ("<div title='a>b' class=\"c\">One</div><a href=x'>two</a>", "One\n\ntwo"),
    ("<form id=form1><label>Name</label><p>The whole text of the page</p><button>Go</button></form>", "The whole text of the page"),
    ("<p>The text of the page</p><form>Your mail: <input></form>", "The text of the page"),
    ("<p class='ad'>Buy <b>now<p>One<ul><li class=advert>Buy<li>Two</ul>", "One\n\nTwo"),
    ("<table><tr><td class='sidebar'>Menu<td><p>Text<tr class=ad><td>Buy</table>After", "Text\n\nAfter"),
])
def test_odd_markup_neither_hides_text_nor_keeps_layout(page, text):
    assert pages.main_text(pages.text_blocks(page), []) == text


def test_unmarked_articles_keep_passages_that_neighbours_repeat():
    page = "<div>Home</div><div><h1>{}</h1><p>A passage of both</p></div><p>About us"
    blocks = [pages.text_blocks(page.format(title)) for title in ("One", "Two")]
    assert pages.main_text(*blocks) == "One\n\nA passage of both"


def test_languages_and_toxicity_on_held_out_rows(spark, tables_dir):
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    found = languages.document_languages_job(spark, tables_dir).join(read("documents").select("doc_id", "lang"), "doc_id")
    held = [r for r in found.collect() if r.held_out and r.lang]
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    scored = toxicity.document_toxicity_job(spark, tables_dir).join(read("labels"), "doc_id").collect()
    held = [r for r in scored if r.held_out]
    assert sum(r.predicted == r.toxic for r in held) >= 0.9 * len(held)


def test_long_clean_documents_count_for_the_toxicity_threshold(spark, scratch_dir):
    # Made-up texts: a doubtful word that is toxic in short texts and clean in many long ones.
    kinds = [("calm", 1, 0, 200), ("vile", 1, 1, 60), ("doubtful", 1, 1, 30), ("doubtful", 1, 0, 15), ("doubtful", 2500, 0, 300)]
    rows = [(f"some {word} words " * times, toxic) for word, times, toxic, n in kinds for _ in range(n)]
    table = spark.createDataFrame([(i, text, "en", toxic) for i, (text, toxic) in enumerate(rows)], "doc_id long, text string, lang string, toxic int")
    table.select("doc_id", "toxic").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, table.drop("toxic"), scratch_dir)
    found = Counter(rows[r.doc_id][0].split()[1] for r in kept.select("doc_id").collect())
    assert found == {"calm": 200, "doubtful": 345}


def test_models_take_odd_texts(spark):
    model = languages.fit([("en", "the cat and the dog"), ("de", "der hund und die katze")], languages.read_pieces())
    found = languages.identify_languages(documents(spark, ODD_TEXTS, score="clash"), model).collect()
    assert [r.lang_pred for r in found][:3] == ["und"] * 3 and all(0 <= r.score <= 1 for r in found)
    assert toxicity.fit([("a", 0, None)]) is None
    assert {r.score for r in toxicity.score_toxicity(documents(spark, ODD_TEXTS), None).collect()} == {0.0}


def test_other_steps_drop_the_encoder_that_a_worker_keeps():
    class HereAndNow:  # runs the function of a task in this process
        def repartition(self, n):
            return self

        def mapInArrow(self, run, schema):
            self.found = [SimpleNamespace(**row) for batch in run(iter([pa.record_batch({"x": [1]})])) for row in batch.to_pylist()]
            return self

        def collect(self):
            return self.found

    vocabulary = bpe.read_vocabulary()
    assert bpe.codec(vocabulary) is bpe.codec(vocabulary)
    assert fit_in_one_task(HereAndNow(), lambda rows: bpe.codec.cache_info().currsize) == 0
