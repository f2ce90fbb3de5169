('PENDING', 'ENQUEUED')
