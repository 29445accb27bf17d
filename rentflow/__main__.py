"""``python -m rentflow``: see ``rentflow.cli``."""

import sys

from rentflow.cli import main

main(sys.argv[1:])
