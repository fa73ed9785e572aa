from twinlane.cli import main

main()
