"""Entry point for `python -m emberlab`."""

from emberlab.cli import main

main()
