import inspect
import json

import pandas as pd
import pytest

from tablewright import cli
from tablewright.plans.wine.challenge import ChallengeSettings, challenge_workflow


@pytest.mark.parametrize("name", cli.JOBS)
def test_cli_options_match_job_signature(name):
    signature = inspect.signature(cli.JOBS[name])
    required = [
        param.name
        for param in signature.parameters.values()
        if param.default is param.empty
    ][1:]
    options = cli.build_job_kwargs().parse_args(
        [name, *[f"--{option.replace('_', '-')}=x" for option in required]]
    )
    signature.bind("session", **cli.job_arguments(cli.JOBS[name], options))


def test_settings_fields_are_exposed_as_options():
    options = cli.build_job_kwargs().parse_args(
        ["wine-challenge", "--source=a", "--work-folder=b", "--max-z=2.5"]
    )
    assert cli.job_arguments(challenge_workflow, options)[
        "settings"
    ] == ChallengeSettings(max_z=2.5)


def test_parses_list_and_mapping_options():
    argv = [
        "heart-clean",
        "--source=a",
        "--output=b",
        '--domains={"cp": [1, 2]}',
        "--measures",
        "age",
        "chol",
    ]
    options = cli.build_job_kwargs().parse_args(argv)
    assert (options.domains, options.measures, options.sparse_above) == (
        {"cp": [1, 2]},
        ["age", "chol"],
        0.95,
    )


def test_word_count_job(spark, tmp_path):
    (tmp_path / "in.txt").write_text("a b  a\n\nA a\n")
    cli.main(
        [
            "words-count",
            f"--source={tmp_path}/in.txt",
            f"--output={tmp_path}/out",
            "--min-count=2",
        ]
    )
    (output_file,) = tmp_path.glob("out/*.txt")
    assert sorted(output_file.read_text().splitlines()) == [" 2", "a 3"]


def test_census_enrich_job(spark, tmp_path, capsys):
    # Synthetic census records.
    record_template = "{}, Company, 77516.9, Diploma, 13, {}, ?, Alone, Group-A, Male, 2174, 0, 40, Nowhere, <=50K"
    lines = [
        record_template.format(39, "Widowed"),
        record_template.format(50, "widowed"),
        record_template.format(39.5, "Divorced"),
        "| remark",
        "",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/people.csv").write_text("\n".join(lines))
    cli.main(
        [
            "census-enrich",
            f"--source={tmp_path}/in",
            f"--output={tmp_path}/out",
            f"--save-result={tmp_path}/result",
        ]
    )

    report = json.loads(capsys.readouterr().out)
    assert (
        report["records"],
        report["missing"]["age"],
        report["missing"]["income"],
    ) == (4, 2, 1)
    people_pdf = pd.concat(map(pd.read_csv, tmp_path.glob("out/people/*.csv")))
    assert len(people_pdf) == len(pd.read_parquet(tmp_path / "result")) == 5
    assert people_pdf.dropna()[["fnlwgt_x_fnlwgt", "female"]].to_numpy().tolist() == [
        [77516**2, 11.61]
    ]
    with pytest.raises(ValueError, match="must not contain"):
        cli.main(
            ["census-enrich", f"--source={tmp_path}/in", f"--output={tmp_path}/in/out"]
        )
