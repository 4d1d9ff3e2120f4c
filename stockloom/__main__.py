import sys

from stockloom.cli import main

sys.exit(main())
