from riskfusion.cli import main

main()
