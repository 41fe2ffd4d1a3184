"""The command line runs a report and writes it to a new folder."""

from __future__ import annotations

import pytest

from stockyard.__main__ import REPORTS, main


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in REPORTS)
