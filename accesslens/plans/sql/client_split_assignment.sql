SELECT client_ip, bucket, split FROM splits
