"""Test the corpus jobs through the CLI. All texts, addresses and turns are synthetic."""

from pathlib import Path

import pandas as pd
import pytest

from hashmark import cli
from hashmark.llm.jobs import JOBS
from hashmark.llm.tokenizing import tokenizer_file
from tests.llm.corpus import generate_text

TEXTS = [
    generate_text(1, 60),
    generate_text(1, 60),
    generate_text(1, 60) + " a@b.invalid",
    "short",
]
ALL_IDS = [0, 1, 2, 3]
# Maps each command to (extra CLI options, output column, expected sorted values).
COMMANDS = {
    "drop-low-quality": ("--docs-path {input} --min-words 61", "doc_id", [2]),
    "score-quality": ("--docs-path {input} --labels-path {input}", "doc_id", ALL_IDS),
    "drop-copies": ("--docs-path {input}", "doc_id", [1, 2, 3]),
    "drop-near-copies": ("--docs-path {input}", "doc_id", [0, 3]),
    "redact-personal-data": (
        "--docs-path {input} --known-path {input}",
        "doc_id",
        ALL_IDS,
    ),
    "filter-urls": (
        "--pages-path {input} --labelled-path {input} {rules}",
        "page_id",
        ALL_IDS,
    ),
    "count-tokens": (
        "--docs-path {input} {tokenizer} --cache-path {cache}",
        "doc_id",
        ALL_IDS,
    ),
    "mix-sources": ("--docs-path {input} --weights 0 1", "doc_id", [3, 3, 3]),
    "format-chats": ("--events-path {input}", "n_turns", [4]),
    "pack-sequences": (
        "--docs-path {input} {tokenizer} --window 4096",
        "sequence_id",
        [0],
    ),
}


@pytest.mark.parametrize("command", [job.__name__.replace("_", "-") for job in JOBS])
def test_job_writes_output_and_cleans_up_staged_tables(
    spark, tmp_path, monkeypatch, command
):
    id_columns = dict.fromkeys(
        ["doc_id", "page_id", "turn", "message_id", "seq"], range(4)
    )
    constants = {
        "conv_id": 1,
        "kind": "message",
        "role": "user",
        "url": "http://a/",
        "blocked": False,
    }
    constants |= {"verdict": "block", "host": "a", "path": "/", "value": "KD-44710"}
    data = {
        "text": TEXTS,
        "source": list("aaab"),
        "quality": [1, 1, 1, 0],
        **id_columns,
        **constants,
    }
    pd.DataFrame(data).to_parquet(tmp_path / "input")
    options, column, expected = COMMANDS[command]
    command_line = (
        f"--show 0 {command} --output-path {tmp_path}/output {options}".format(
            input=tmp_path / "input",
            cache=tmp_path / "cache",
            rules=f"--rules-path {tmp_path / 'input'}",
            tokenizer=f"--tokenizer-path {tokenizer_file('byte_bpe_50k.json')}",
        )
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    monkeypatch.setattr(cli, "get_spark", lambda master, settings: spark)
    cli.main(command_line.split(), JOBS)
    assert sorted(pd.read_parquet(tmp_path / "output")[column]) == expected
    assert set(checkpoint_dir.iterdir()) == paths_before
