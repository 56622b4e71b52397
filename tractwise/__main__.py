import sys

from tractwise.cli import main

sys.exit(main())
