import inspect

import pandas as pd
import pytest

from tablewright import cli
from tablewright.llm.jobs import JOBS


@pytest.mark.parametrize("name", JOBS)
def test_cli_options_match_job_signature(name):
    signature = inspect.signature(JOBS[name])
    required = [
        param.name
        for param in signature.parameters.values()
        if param.default is param.empty
    ][1:]
    options = cli.build_job_kwargs(JOBS).parse_args(
        [name, *[f"--{option.replace('_', '-')}=1" for option in required]]
    )
    signature.bind("session", **cli.job_arguments(JOBS[name], options))


def test_cli_counts_tokens(spark, tmp_path):
    pd.DataFrame({"doc_id": [7], "text": ["unread, read"]}).to_parquet(
        tmp_path / "in.parquet"
    )
    (tmp_path / "vocab.txt").write_text("un\nread\n##read\n")
    options = [
        f"--source={tmp_path}/in.parquet",
        f"--vocabulary={tmp_path}/vocab.txt",
        f"--save-result={tmp_path}/out",
    ]
    cli.main(["count-tokens", *options], JOBS)
    assert pd.read_parquet(tmp_path / "out").to_numpy().tolist() == [[7, 4, 3, 1]]
