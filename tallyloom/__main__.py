"""``python -m tallyloom JOB INPUT OUTPUT``: see :mod:`tallyloom.cli`."""

import sys

from tallyloom.cli import main

sys.exit(main())
