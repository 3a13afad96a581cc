from viewtally.cli import main

raise SystemExit(main())
