"""Tests for the command-line interface."""

from datetime import date

import pytest

from lotwatch import cli


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())
