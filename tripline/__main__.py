"""Run a job from the command line: ``python -m tripline --help``."""

from tripline.cli import main

main()
