import sys

from masterloom.cli import main

sys.exit(main())
