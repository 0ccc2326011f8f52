"""Tests for the command-line interface."""

import pytest

from kinfold import cli
from kinfold.jobs import JOBS
from kinfold.sources.tables import Table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_help_lists_all_jobs():
    assert set(JOBS) <= set(cli.build_parser().format_help().split())


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ([], "--data or --table"),
        (["--table", "films=x"], "NAME=PATH"),
        (["--data", "/nowhere"], "no input table"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["movie_means", *arguments])
    assert exc_info.value.code
    assert complaint in capsys.readouterr().err
