from shelfline.cli import main

raise SystemExit(main())
