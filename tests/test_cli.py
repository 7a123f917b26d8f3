import logging

import pytest

from cytotally.cli import build_parser, discover_commands, main


@pytest.fixture(autouse=True)
def restore_log_level():
    yield
    logging.getLogger("cytotally").setLevel(logging.NOTSET)


@pytest.mark.parametrize(
    "words", [[], *([name] for name in discover_commands())], ids=" ".join
)
def test_every_command_has_help(words, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([*words, "--help"])
    assert "usage: cytotally" in capsys.readouterr().out


@pytest.mark.parametrize(
    "words", [["summary_export", "in"], ["cohort_size", "in", "--cohort", "colour=red"]]
)
def test_rejects_missing_or_invalid_arguments(words):
    with pytest.raises(SystemExit, match="2"):
        main(words)
