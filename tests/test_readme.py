"""Check that the README stays in sync with the code."""

import re
from pathlib import Path

from nightrate.jobs.index import discover_jobs
from nightrate.settings import Settings

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_documented_settings_match_defaults():
    [toml_text] = re.findall(r"```toml\n(.*?)```", README, re.DOTALL)
    assert Settings().with_toml(toml_text) == Settings()


def test_every_job_is_documented():
    assert [name for name in discover_jobs() if f"`{name}`" not in README] == []
