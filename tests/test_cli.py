"""Tests for the command-line interface."""

import pytest

from tabulark.catalog import JOBS
from tabulark.cli import main


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)
