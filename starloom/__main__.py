from starloom.cli import main

raise SystemExit(main())
