SELECT week_from, open, high, low, close, volume, symbol, avg, pk FROM bar_history
