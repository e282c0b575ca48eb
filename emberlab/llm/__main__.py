"""Entry point for `python -m emberlab.llm`: runs the library CLI with the corpus jobs registered."""

from importlib import import_module

from emberlab.cli import main

import_module("emberlab.llm.jobs")
main()
