"""Test the corpus CLI jobs and model persistence. All texts and URLs are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hirelake.llm.cli import COMMANDS, main
from hirelake.llm.language import LanguageModel, fit_language
from hirelake.llm.quality import QualityModel, fit_quality
from hirelake.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_file
from tests.llm.corpus import documents, generated, random_text
from tests.support import data_folder, values


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name, input_path, *options):
        main([name, str(input_path), str(tmp_path / name), *map(str, options)])
        return tmp_path / name

    return run_command


@pytest.fixture
def table(tmp_path):
    def write_input(**columns):
        pq.write_table(pa.table(columns), tmp_path / "input.parquet")
        return tmp_path / "input.parquet"

    return write_input


def column(path, name, order="doc_id"):
    return pq.read_table(path).sort_by(order)[name].to_pylist()


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit):
        main([name, "--help"])
    assert f"usage: python -m hirelake.llm {name}" in capsys.readouterr().out


def test_existing_output_is_not_overwritten(run, tmp_path):
    (tmp_path / "drop-copies").write_text("earlier work")
    with pytest.raises(SystemExit):
        run("drop-copies", tmp_path / "unread")
    assert (tmp_path / "drop-copies").read_text() == "earlier work"


def test_classifiers_fitted_on_one_corpus_filter_another(run):
    train_dir = data_folder("sf0.01")
    test_path = f"{data_folder('sf0.001')}/documents.parquet"
    language_model_path = run("fit-language", f"{train_dir}/documents.parquet")
    retained_ids = set(
        column(
            run(
                "filter-language",
                test_path,
                "--model",
                language_model_path,
                "--languages",
                "en",
            ),
            "doc_id",
        )
    )
    docs = generated("sf0.001", "documents")
    assert sum(
        (doc_id in retained_ids) == (row["lang"] == "en")
        for doc_id, row in docs.items()
    ) > 0.9 * len(docs)

    quality_model_path = run(
        "fit-quality",
        f"{train_dir}/documents.parquet",
        "--labels",
        f"{train_dir}/labels.parquet",
    )
    retained_ids = set(
        column(
            run("filter-quality", test_path, "--model", quality_model_path), "doc_id"
        )
    )
    labels = generated("sf0.001", "labels")
    assert sum(
        (doc_id in retained_ids) == row["quality"] for doc_id, row in labels.items()
    ) > 0.9 * len(labels)


@pytest.mark.parametrize("examples", [0, 8])
def test_save_and_load_preserves_classifier_scores(spark, tmp_path, examples):
    docs_df = documents(
        spark, [(i, random_text(i, 30), "xy"[i % 2], f"s{i % 3}") for i in range(8)]
    )
    train_df = docs_df.filter(f"doc_id < {examples}")
    language_model = fit_language(train_df, steps=10)
    language_model.save(spark, tmp_path / "language.npz")
    loaded_model = LanguageModel.load(spark, tmp_path / "language.npz")
    assert values(loaded_model.predictions(docs_df)) == values(
        language_model.predictions(docs_df)
    )

    quality_model = fit_quality(
        docs_df,
        train_df.selectExpr("doc_id", "doc_id % 2 AS quality"),
        ["source"],
        steps=10,
    )
    quality_model.save(spark, tmp_path / "quality.npz")
    assert values(
        QualityModel.load(spark, tmp_path / "quality.npz").scores(docs_df)
    ) == values(quality_model.scores(docs_df))


def test_pipeline_deduplicates_removes_boilerplate_and_packs_sequences(run, table):
    bodies = [random_text(seed, 1_500) for seed in range(3)]
    texts = [f"Accept all cookies\n{text}" for text in bodies]
    docs_path = table(doc_id=range(5), text=[texts[0], *texts, f"{texts[2]} more"])
    clean_path = run(
        "drop-boilerplate", run("drop-near-copies", run("drop-copies", docs_path))
    )
    assert (column(clean_path, "doc_id"), column(clean_path, "text")) == (
        [1, 2, 3],
        bodies,
    )
    packed_path = run(
        "pack",
        clean_path,
        "--tokenizer",
        tokenizer_file(BYTE_TOKENIZER),
        "--end-id",
        50256,
        "--window",
        500,
    )
    assert max(column(packed_path, "n_tokens", "sequence_id")) == 500
    assert set().union(*column(packed_path, "doc_ids", "sequence_id")) == {1, 2, 3}


def test_encoding_round_trips_and_common_texts_have_lower_perplexity(run, table):
    texts = [*["the cat sat"] * 7, "sat the the cat"]
    docs_path = table(doc_id=range(8), text=texts)
    tokenizer_args = ("--tokenizer", tokenizer_file(PIECE_MODEL))
    assert (
        column(
            run("decode", run("encode", docs_path, *tokenizer_args), *tokenizer_args),
            "text",
        )
        == texts
    )
    *common, rare = column(
        run("score-ngrams", docs_path, "--model", run("fit-ngrams", docs_path)),
        "perplexity",
    )
    assert 1 < max(common) < rare


def test_urls_are_classified_by_saved_rules_and_allowlist(run, table):
    urls = [
        f"http://{site}.example/{word}/{n}"
        for site in "ab"
        for word in ("prize", "news")
        for n in range(10)
    ]
    pages_path = table(
        page_id=range(40),
        url=urls,
        verdict=["block" if "prize" in url else "allow" for url in urls],
    )
    output_path = run(
        "judge-urls",
        pages_path,
        "--model",
        run("fit-url-rules", pages_path),
        "--allow",
        "b.example/",
    )
    assert column(output_path, "verdict", "page_id") == ["block"] * 10 + ["allow"] * 30


def test_embeddings_are_grouped(run, table):
    embeddings_path = table(
        vec_id=[1, 2, 3],
        label=[0, 0, 0],
        embedding=[[1.0, 0.0], [1.0, 0.01], [0.0, 1.0]],
    )
    assert column(
        run("group-embeddings", embeddings_path), "component_id", "vec_id"
    ) == [1, 1, 3]


def test_pipeline_removes_repetition_decontaminates_and_aligns(run, table, tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": ["what is two and two"]}),
        tmp_path / "items.parquet",
    )
    docs_path = table(doc_id=[1, 2], text=["ha " * 9, "So: what is two and two?"])
    clean_path = run(
        "decontaminate",
        run("drop-repetition", docs_path),
        "--benchmark",
        tmp_path / "items.parquet",
    )
    assert column(clean_path, "text") == ["ha  ", "So: ?"]
    tokenizer_args = (
        "--byte-tokenizer",
        tokenizer_file(BYTE_TOKENIZER),
        "--piece-model",
        tokenizer_file(PIECE_MODEL),
    )
    assert column(run("align", clean_path, *tokenizer_args), "n_groups") == [2, 3]
