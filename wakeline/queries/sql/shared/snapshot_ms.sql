1743206400000
