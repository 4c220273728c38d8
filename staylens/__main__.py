"""``python -m staylens <job> --data DIR [--out PATH]``: see ``staylens.plans.cli``."""

import sys

from staylens.plans.cli import run

run(sys.argv[1:])
