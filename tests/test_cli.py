"""Test the CLI and the invariants shared by all of its jobs."""

from __future__ import annotations

import inspect

import pytest

from tasteloom import cli
from tests.support import load

FAST_TRAINING_PARAMS = {
    "iterations": 1,
    "epochs": 1,
    "sweeps": 1,
    "regs": [0.1],
    "ranks": [5],
    "shares": [1.0],
}


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_job", "--data", "x"], "invalid choice"),
    ],
)
def test_invalid_arguments_are_reported_before_session_starts(
    capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        cli.parse_args(arguments)
    assert complaint in capsys.readouterr().err
