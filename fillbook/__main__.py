from fillbook.cli import main

raise SystemExit(main())
