import sys

from shiftcost.cli import main

sys.exit(main())
