"""Test the command-line interface."""

import pytest
from tests.support import key, values
from tillhouse.cli import JOBS, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
