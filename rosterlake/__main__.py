from rosterlake.cli import main

main()
