import sys

from regionrisk.cli import main

sys.exit(main())
