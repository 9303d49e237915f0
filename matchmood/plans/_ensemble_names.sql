['ExtremeNegative', 'MildlyNegative', 'Neutral', 'MildlyPositive', 'ExtremePositive']
