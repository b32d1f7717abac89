import sys

from slotcast.cli import main

sys.exit(main())
