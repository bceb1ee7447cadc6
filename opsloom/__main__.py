"""Entry point for ``python -m opsloom``."""

from opsloom.cli import main

main()
