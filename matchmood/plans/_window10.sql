make_timestamp((epoch_us(created_at) // 10000000) * 10000000)
