import sys

from tableflow.cli import main

sys.exit(main())
